"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage.
``sf_dir`` is the data directory, which also contains the ``labels`` and ``benchmark`` tables. All
stages except the last return a subset of ``docs`` with the rows unchanged, preserving extra columns
regardless of their names. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.contamination import find_contamination
from peerlake.llm.documents import pack_source_row, is_held_out
from peerlake.llm.exact_copies import drop_exact_duplicates
from peerlake.llm.jaccard import cluster_by_jaccard
from peerlake.llm.pieces import PieceModel, encode_pieces
from peerlake.llm.queries import read_table
from peerlake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model, score_toxicity
from peerlake.runtime.scratch import WorkingTable, scratch_scope

_CORE_COLUMNS = ("doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, scoring the full text without truncation.

    Empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    return _restore_input_columns(
        score_toxicity(_pack_extra_columns(docs), model).where(
            F.col("score") < TOXICITY_THRESHOLD
        ),
        docs,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id and breaking ties by lowest row hash.

    Empty texts are duplicates of each other. Long texts are compared in full.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties by row hash.

    Documents are linked at a Jaccard similarity threshold of 0.8 over all five-word shingles,
    regardless of text length. Texts with no words are always kept.
    """
    packed_df = _pack_extra_columns(docs)
    return _restore_input_columns(
        cluster_by_jaccard(packed_df, carry=packed_df.columns).where("kept"), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their full text.

    Empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    flagged_df = find_contamination(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(flagged_df.where("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, token ``ids`` and ``decoded`` text.

    Text is never truncated, empty text produces no ids, and duplicate rows are each encoded.
    """
    return encode_pieces(docs, PieceModel(), round_trip=True).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = WorkingTable(spark)
    for _, stage in STAGES:
        with scratch_scope():
            checkpoint.write(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack non-core columns into a struct so that output columns cannot overwrite them."""
    extra_columns = [name for name in docs.columns if name not in _CORE_COLUMNS]
    return docs.select(
        *_CORE_COLUMNS,
        *([pack_source_row(extra_columns).alias("others")] if extra_columns else [])
    )


def _restore_input_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    extra_struct = F.col("others")
    return packed_df.select(
        *(
            name if name in _CORE_COLUMNS else extra_struct[name].alias(name)
            for name in docs.columns
        )
    )
