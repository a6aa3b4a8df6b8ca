"""Synthetic corpora and helpers for reading tables without Spark."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT, _ID = pa.string(), pa.int64()

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT, "n_chars": _ID}
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema({"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": _ID, "text": _TEXT}),
    "pages": pa.schema({"page_id": _ID, "url": _TEXT, "html": _TEXT}),
    "embeddings": pa.schema({"vec_id": _ID, "embedding": pa.list_(pa.float32())}),
}

# Intermediate and output column names, added to every written table to expose name collisions.
CONFLICTING_COLUMNS = """
    about block bucket columns contaminated copies count digest findings group_size host id ids
    keep_id kept key lang_pred leaks n_links node others rank row_no rule score size source_row
    text_key verdict _key_hash a.b n_words notices whitened word words x
""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate nonsense words deterministically from ``seed``."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "bdfgklméñü")
    return " ".join(
        f"a{rng.randrange(vocabulary)}".translate(digit_to_letter)
        for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Build rows with nulls, empty and very long texts, ties, and duplicate texts, rows and IDs."""
    passage = generate_text(1, 80)
    other_passage = generate_text(2, 120)
    # These are fake credentials for testing.
    secrets = (
        "😀 Token='"
        + "ab12" * 10
        + "' AKIA"
        + "X" * 16
        + " password=short secret:\t12345678"
    )
    texts = [
        (1, passage),
        (1, passage),
        (1, other_passage),
        (2, f"{generate_text(3, 30)} {passage}\n{generate_text(4, 30)}"),
        (3, passage.replace(" ", " \t\r\n")),
        (None, other_passage),
        (None, None),
        (-7, f"{other_passage} and a tail"),
        (2**62, other_passage.upper()),
        (4, None),
        (5, ""),
        (6, " \n\x0b\x0c"),
        (7, "\t"),
        (8, "two words"),
        (9, "TWO  words"),
        (10, "1234 ... 5678"),
        (11, generate_text(5, 120_000) + " " + passage),
        (12, "x" * 70_000),
        (13, "ha " * 400),
        (14, "\x00 \u00a0 \u2028 ▁ ▁▁x 漢字 İ ß <s> \r\n  trailing  "),
        (15, secrets),
        (15, secrets),
        (16, "Here is one made up item of just nine short words."),
        (17, f"{generate_text(6, 60)} | {generate_text(6, 60)}"),
    ]
    languages = ["en", "de", None]
    return [(*row, languages[n % 3], None, None) for n, row in enumerate(texts)]


def write_corpus(folder: Path, **rows: list[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        table = pa.Table.from_pylist(records, schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.array([column] * len(table), _TEXT))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def stored(
    data_dir: str, table: str = "documents", columns: str = "doc_id text"
) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=columns.split())
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset, ignoring order."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
