"""License notice detection by diagonal voting, using only built-in Spark functions.

Every word n-gram in a text is hashed and joined to its occurrences in the templates. Each match
votes for a *diagonal*: the word offset at which the template would start in the text. A verbatim
notice puts all its votes on one diagonal, and each inserted or deleted word shifts later votes to
an adjacent one. A diagonal with more votes than its neighbours is therefore merged with them into
a *band*, and the span that the band covers is verified against the template.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.documents import (
    ascii_lower,
    pack_source_row,
    text_key,
    unpack_source_row,
    sanitize_text,
)
from peerlake.llm.staging import StagedTable
from peerlake.operators.combine import lookup_join

# Broadcast the templates up to this total word count, on the order of a hundred full licenses.
BROADCAST_WORDS = 500_000

# Digits, letters and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Encode each distinct template word as one character above the Basic Multilingual Plane, so that
# Spark's levenshtein computes a word-level edit distance.
_SYMBOLS = """transform(words, word ->
    decode(unhex(lpad(hex(65535 + array_position(words, word)), 8, '0')), 'UTF-32'))"""


def create_template_table(
    spark: SparkSession, notices: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build the template DataFrame for ``scan_licenses`` from a short list of ``(label, text)``."""
    rows = F.array(*(F.struct(F.lit(label), F.lit(text)) for label, text in notices))
    typed_rows = rows.cast("array<struct<label: string, text: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    ngram_size: int = 3,
    min_similarity: float = 0.8,
    max_drift: int = 12,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns of ``docs`` with all matches of the ``(label, text)`` templates.

    Matching ignores ASCII case and punctuation. A span matches if its word-level edit distance from
    the template is at most ``1 - min_similarity`` times the template's length. At 0.8, phrases of
    up to four words must match exactly. Words count as unchanged only within matching n-grams of
    ``ngram_size`` words that are at most ``max_drift`` words from the dominant alignment.

    Adds ``n_words`` and ``notices``, a sorted array of ``(start, end, label, template, similarity)``
    with half-open word positions and the template's words joined by spaces. Notices may overlap,
    but an inexact match is suppressed by a more similar one at the same location, because related
    licenses share most of their wording.

    Null and empty texts have no words and no notices, and duplicate rows each get the same result.
    Templates are deduplicated, and those without a label or words are ignored.
    """
    if ngram_size < 1 or max_drift < 0 or not 0 < min_similarity <= 1:
        raise ValueError(
            "expected gram_words >= 1, max_drift >= 0 and 0 < min_similarity <= 1"
        )
    staged_templates = StagedTable(
        _prepare_templates(templates, ngram_size, min_similarity),
        "coalesce(sum(size(words)), 0) AS words",
        "collect_set(width) AS widths",
    )
    can_broadcast = staged_templates.measured["words"] <= BROADCAST_WORDS
    ngram_index = _template_ngrams(staged_templates.rows)
    template_metadata = staged_templates.rows.drop("words")
    if can_broadcast:
        ngram_index = F.broadcast(ngram_index)
        template_metadata = F.broadcast(template_metadata)

    texts = docs.select(text_key().alias("key"), _words().alias("words"))
    votes = _hash_ngrams(
        texts, sorted(staged_templates.measured["widths"]) or [1]
    ).join(ngram_index, "hash")
    bands = _merge_diagonals(votes.where("slice(run, 1, width) = gram"), max_drift)
    notices = _suppress_overlapping_notices(
        _verify_bands(bands.join(template_metadata, "template_id"))
    )

    n_words = F.regexp_count(sanitize_text(), F.lit(_WORD)).cast("long")
    rows = docs.select(
        pack_source_row(carry), text_key().alias("key"), n_words.alias("n_words")
    )
    return unpack_source_row(
        lookup_join(rows, StagedTable(notices).rows, ["key"]),
        n_words=F.col("n_words"),
        notices=F.coalesce("notices", F.array()),
    )


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(_WORD), 0)


def _prepare_templates(
    templates: DataFrame, ngram_size: int, min_similarity: float
) -> DataFrame:
    """Tokenize and deduplicate templates, adding their n-gram ``width`` and allowed ``edits``."""
    return (
        templates.select(F.col("label").cast("string"), _words().alias("words"))
        .where("label IS NOT NULL AND size(words) > 0")
        .distinct()
        .selectExpr(
            "monotonically_increasing_id() AS template_id",
            "label",
            "words",
            "array_join(words, ' ') AS template",
            f"{_SYMBOLS} AS symbols",
            f"least(size(words), {ngram_size:d}) AS width",
            f"int(size(words) * (1 - {min_similarity:.9f}BD)) AS edits",
        )
    )


def _template_ngrams(templates: DataFrame) -> DataFrame:
    """Explode templates into one row per n-gram, with its words (``gram``) and ``hash``."""
    return (
        templates.selectExpr(
            "template_id",
            "width",
            "edits",
            "size(words) - edits AS needed",
            "posexplode(transform(sequence(1, size(words) - width + 1),"
            " first -> slice(words, first, width))) AS (place, gram)",
        )
    ).withColumn("hash", F.xxhash64("width", "gram"))


def _hash_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Hash the n-gram of each width at each ``position``, keeping the words in ``run``."""
    offsets = range(widths[-1])
    shifted = (
        F.slice("words", offset + 1, F.size("words")).alias(f"w{offset}")
        for offset in offsets
    )
    words = [F.col(f"next.w{offset}") for offset in offsets]
    hashes = F.array(*(F.xxhash64(F.lit(width), *words[:width]) for width in widths))
    return texts.select(
        "key", F.posexplode(F.arrays_zip(*shifted)).alias("position", "next")
    ).select(
        "key", "position", F.explode(hashes).alias("hash"), F.array(*words).alias("run")
    )


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    """Merge diagonals into a ``band`` around each local maximum, keeping bands with enough votes.

    Votes are collected as sets, so duplicate texts add none and the template bounds a band's size.
    """
    nearby_diagonals = f"""
        collect_list(struct(diagonal, places)) OVER (
            PARTITION BY key, template_id ORDER BY diagonal
            RANGE BETWEEN {max_drift:d} PRECEDING AND {max_drift:d} FOLLOWING)"""
    ranks_higher = """size(other.places) > size(places)
        OR size(other.places) = size(places) AND other.diagonal < diagonal"""
    diagonal = F.expr("position - place AS diagonal")
    return (
        votes.groupBy("key", "template_id", "width", "edits", "needed", diagonal)
        .agg(F.collect_set("place").alias("places"))
        .withColumn("band", F.expr(nearby_diagonals))
        .withColumn(
            "band", F.expr("filter(band, one -> abs(one.diagonal - diagonal) <= edits)")
        )
        .where(f"NOT exists(band, other -> {ranks_higher})")
        .where("width * size(flatten(band.places)) >= needed")
        .select("key", "template_id", "band")
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Keep bands whose span, with unmatched words masked, is within the allowed edit distance."""
    matched_words = """
        array_sort(array_distinct(flatten(transform(band, one ->
            transform(
                array_distinct(flatten(transform(one.places, at -> sequence(at, at + width - 1)))),
                at -> struct(one.diagonal + at AS position, symbols[at] AS symbol))))))"""
    span = """
        array_join(transform(voted, (word, nth) ->
            repeat(' ', word.position - voted[greatest(nth - 1, 0)].position - 1) || word.symbol),
            '')"""
    return (
        bands.withColumn("voted", F.expr(matched_words))
        .selectExpr(
            "key",
            "bigint(voted[0].position) AS start",
            "element_at(voted, -1).position + 1L AS end",
            "label",
            "template",
            "size(symbols) AS length",
            # Emit the distance from a generator so Spark does not recompute it for the filter.
            f"explode(array(levenshtein({span}, array_join(symbols, ''), edits))) AS distance",
        )
        .where("distance >= 0")
        .withColumn("similarity", F.expr("(length - distance) / length"))
    )


def _suppress_overlapping_notices(matches: DataFrame) -> DataFrame:
    """Return ``(key, notices)``, dropping notices mostly covered by one with higher similarity."""
    notice = F.struct("start", "end", "label", "template", "similarity")
    overlap = "least(one.end, other.end) - greatest(one.start, other.start)"
    is_suppressed = f"other.similarity > one.similarity AND 4 * ({overlap}) > 3 * (one.end - one.start)"
    should_keep = f"one.similarity = 1 OR NOT exists(notices, other -> {is_suppressed})"
    return (
        matches.groupBy("key")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
        .selectExpr("key", f"filter(notices, one -> {should_keep}) AS notices")
    )
