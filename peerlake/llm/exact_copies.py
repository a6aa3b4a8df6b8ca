"""Exact deduplication of whole documents."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from peerlake.llm.documents import (
    pack_source_row,
    id_sort_key,
    tiebreak_hash,
    unpack_source_row,
    sanitize_text,
)
from peerlake.llm.staging import StagedTable
from peerlake.operators.combine import lookup_join

# Matches runs of whitespace, except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"


def normalized_text(column: str = "text") -> Column:
    """Collapse each run of whitespace to a single space, without trimming."""
    return F.regexp_replace(sanitize_text(column), _IRREGULAR_WHITESPACE, " ")


def content_hash(text: Column) -> Column:
    """Return a 128-bit hash for grouping duplicate candidates. It need not be collision-free."""
    return F.unhex(F.md5(text))


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` columns that mark exact duplicates in ``docs``.

    Documents are duplicates when their ``normalized_text`` is equal. Rows are grouped by a 128-bit
    hash and compared byte for byte within each group, so a hash collision never drops a document.
    Null and empty texts form one group.

    Exactly one row per group is kept: the one with the smallest id (nulls last), with ties broken
    by the lowest hash of its columns. Only texts with the same hash are compared. Skewed groups are
    handled by partial aggregation and, in joins, by adaptive query execution.
    """
    candidates, unique_rows = _split_by_shared_hash(docs)
    text = normalized_text("source_row.text")
    doc_id = F.col("source_row.doc_id")

    canonical_row = F.min(F.struct(*_dedup_order(), "row_no", doc_id))
    duplicate_groups = (
        _group_by_content(candidates)
        .agg(canonical_row.alias("keeper"), F.count("*").alias("size"))
        .where("size > 1")
        .groupBy("digest")
        .agg(
            F.expr("map_from_entries(collect_list((text, (keeper, size)))) AS by_text")
        )
    )
    joined = lookup_join(
        candidates, StagedTable(duplicate_groups).rows, ["digest"]
    ).withColumn("copies", F.try_element_at("by_text", text))
    is_unique = F.col("copies").isNull()
    return unpack_source_row(
        joined.unionByName(unique_rows, allowMissingColumns=True),
        keep_id=F.when(is_unique, doc_id).otherwise(F.col("copies.keeper.doc_id")),
        group_size=F.coalesce("copies.size", F.lit(1)),
        kept=is_unique | (F.col("row_no") == F.col("copies.keeper.row_no")),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return only the rows that ``mark_exact_duplicates`` keeps, without the cost of its joins."""
    canonical_row = F.min_by("source_row", F.struct(*_dedup_order())).alias(
        "source_row"
    )
    return unpack_source_row(
        _group_by_content(_with_content_hash(docs)).agg(canonical_row)
    )


def _split_by_shared_hash(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into numbered duplicate candidates and unique rows, using only hash counts."""
    hashed = _with_content_hash(docs)
    shared_hashes = StagedTable(
        hashed.groupBy("digest").count().where("count > 1")
    ).rows
    numbered = hashed.withColumn("row_no", F.monotonically_increasing_id())
    # Materialize the row numbers so they stay stable across task retries.
    candidates = StagedTable(
        lookup_join(numbered, shared_hashes, ["digest"], "inner").drop("count")
    ).rows
    # Spark would push an anti join below the projection and hash each text once per join key.
    return candidates, lookup_join(hashed, shared_hashes, ["digest"]).where(
        "count IS NULL"
    ).drop("count")


def _dedup_order() -> list[Column]:
    return [id_sort_key("source_row.doc_id"), tiebreak_hash(F.col("source_row"))]


def _with_content_hash(docs: DataFrame) -> DataFrame:
    return docs.select(
        pack_source_row(docs.columns), content_hash(normalized_text()).alias("digest")
    )


def _group_by_content(rows: DataFrame) -> GroupedData:
    """Group by hash, then text. Texts are compared only on equal hashes, to resolve collisions."""
    return rows.groupBy("digest", normalized_text("source_row.text").alias("text"))
