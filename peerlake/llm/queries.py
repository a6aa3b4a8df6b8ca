"""Queries that run the corpus operators on a data directory's tables with standard parameters.

Results contain digests instead of texts and token ids, so that runs can be compared row by row.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.contamination import find_contamination
from peerlake.llm.credentials import DETECTORS, scan_credentials
from peerlake.llm.documents import is_held_out
from peerlake.llm.exact_copies import mark_exact_duplicates, normalized_text
from peerlake.llm.jaccard import cluster_by_jaccard
from peerlake.llm.language import identify_languages, fit_language_profiles
from peerlake.llm.license_notices import COMMON_LICENSES, KEY_PHRASES
from peerlake.llm.licenses import scan_licenses, create_template_table
from peerlake.llm.long_repeats import remove_long_repeats
from peerlake.llm.pieces import PieceModel, encode_pieces
from peerlake.llm.repeated_windows import remove_repeated_windows
from peerlake.llm.staging import StagedTable
from peerlake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model, score_toxicity
from peerlake.llm.urls import classify_urls, create_rule_table
from peerlake.llm.whitening import fit_whitening, is_finite_vector, whiten

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus all spans as a string."""
    scanned = scan_credentials(read_table(spark, data_dir, "documents"))
    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(_format_findings(filter_findings(*strong_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_findings(F.col("findings")).alias("spans"),
        F.expr("bigint(size(filter(findings, finding -> finding.linked))) AS n_linked"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, PieceModel(model_path), round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the kept text's digest."""
    return remove_repeated_windows(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and longest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(leaks)) AS n_items",
        "bigint(coalesce(array_max(leaks.matched_tokens), 0)) AS matched_tokens",
        "array_contains(leaks.reparameterised, true) AS reparameterised",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles fitted without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, fit_language_profiles(docs.where(~is_held_out()))
    ).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long repeats; return each document's byte counts and a digest of the kept bytes."""
    return remove_long_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``, based on its own URL or its aliases."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, create_rule_table(spark, URL_RULES), carry=["page_id"])


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(normalized_text(), 256).alias("text_sha256")
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and component at Jaccard threshold 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, shingle_words=4, threshold=0.85)


def whitened_embeddings(
    spark: SparkSession, data_dir: str, num_components: int = 4
) -> DataFrame:
    """Quantize the embeddings and whiten them along the leading principal components.

    Values are rounded down to multiples of 1/256, and the model is fitted on the distinct vectors.

    Returns one row per vector and component. ``deviation`` is the vector's squared distance from
    the mean times ``n`` squared, as an exact integer, or null on 64-bit overflow.
    ``identity_error`` is how far the empirical covariance of the whitened distinct vectors is from
    the identity matrix.
    """
    quantized = (
        read_table(spark, data_dir, "embeddings")
        .where(is_finite_vector(F.col("embedding")))
        .selectExpr(
            "vec_id", "transform(embedding, entry -> floor(256 * double(entry))) AS x"
        )
    )
    distinct_vectors = StagedTable(quantized.select("x").distinct()).rows
    model = fit_whitening(distinct_vectors, num_components, "x")
    training_vectors = distinct_vectors.where(F.size("x") == len(model.mean))
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    error = _identity_error(whiten(training_vectors, model, "x"), len(model.components))
    return (
        whiten(quantized, model, "x")
        .withColumn("deviation", _scaled_distance(training_vectors, model.count))
        .selectExpr("vec_id", "deviation", "posexplode(whitened) AS (place, whitened)")
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("place")].alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key phrase positions, license labels and highest similarity."""
    docs = read_table(spark, data_dir, "documents")
    phrases = [text for _, text in KEY_PHRASES]
    phrase_matches = F.filter("notices", lambda notice: notice.template.isin(phrases))
    labels_sql = "array_join(array_sort(array_distinct({}.label)), ',')".format
    return (
        scan_licenses(docs, create_template_table(spark, COMMON_LICENSES))
        .withColumn("base", phrase_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.start) AS first_word",
            "array_max(base.start) AS last_word",
            f"{labels_sql('base')} AS base_labels",
            f"{labels_sql('notices')} AS labels",
            "coalesce(array_max(notices.similarity), 0) AS score",
        )
    )


def _scaled_distance(vectors: DataFrame, count: int) -> Column:
    """Return the sum of ``(count * x - S)**2``, where ``S`` is the sum of all ``vectors``."""
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.try_sum("col"))
    totals = F.lit([total for _, total in sorted(sums.collect())]).cast("array<long>")
    diffs = F.zip_with(
        "x",
        totals,
        lambda value, total: F.try_subtract(F.try_multiply(value, F.lit(count)), total),
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(
        diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
    )


def _identity_error(df: DataFrame, num_components: int) -> float:
    errors = [
        F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j))
        for i, j in combinations_with_replacement(range(num_components), 2)
    ]
    return max(df.agg(*errors).first()) if errors else 0.0


def _format_findings(findings: Column) -> Column:
    """Format findings as ``kind:start:end``, sorted by start and then by detector order."""
    kinds = F.array(*(F.lit(detector.kind) for detector in DETECTORS))
    entries = F.transform(
        findings,
        lambda finding: F.struct(
            finding.start,
            F.array_position(kinds, finding.kind),
            F.concat_ws(":", finding.kind, finding.start, finding.end).alias("entry"),
        ),
    )
    return F.array_join(F.sort_array(entries)["entry"], ",")
