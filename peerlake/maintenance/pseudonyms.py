"""Pseudonymised export of the ten tables for external analysts, with referential integrity."""

from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.derived.names import mentions
from peerlake.functions.sql import single_row_df
from peerlake.operators.combine import lookup_join
from peerlake.runtime.concurrent import run_concurrently
from peerlake.runtime.files import Folder
from peerlake.runtime.scratch import write_with_metrics
from peerlake.schema import STORED_TABLES, TableSpec
from peerlake.sources.csv_export import current_export, new_export
from peerlake.sources.tables import Tables

# HMAC block size for SHA-256, and the inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonymise_tables(
    tables: Tables, output: str, key: str | bytes, min_group: int = 5
) -> Tables:
    """Write pseudonymised tables as a new export under ``output`` and return them.

    A pseudonym is the hex-encoded HMAC-SHA-256 of the name's exact bytes under ``key``, so the same
    key produces the same pseudonyms across tables and releases. Neither the key nor the
    name-to-pseudonym mapping is written.

    ``birthday`` is generalised to ``born``: the month if at least ``min_group`` peers share it,
    else the year if at least ``min_group`` of the remaining peers share it, else null. The export
    is published only after validating that row counts match and no original name remains.
    """
    key_bytes = key.encode() if isinstance(key, str) else key
    if not key_bytes or min_group < 1:
        raise ValueError("expected a key and a smallest group of at least one peer")
    spark = tables.peers.sparkSession
    staging_dir = f"_draft-{uuid4().hex}"
    releases = Folder(spark, output)
    staged_tables = _open_tables(spark, f"{releases.path}/{staging_dir}")

    def write_table(spec: TableSpec) -> None:
        masked_cols = {
            name: pseudonym(spark, F.col(name), key_bytes) for name in spec.name_columns
        }
        if spec.name == "peers":
            # Reorder the rows, since the original order could be used to re-identify peers.
            df = _generalise_birthdays(tables.peers, min_group).withColumns(masked_cols)
            df = df.hint("rebalance", "nickname").sortWithinPartitions("nickname")
        else:
            df = tables[spec.name].select(spec.columns).withColumns(masked_cols)
        write_with_metrics(df, f"{releases.path}/{staging_dir}/{spec.name}.parquet")
        if staged_tables[spec.name].count() != tables[spec.name].count():
            raise RuntimeError(f"the copy of {spec.name} has another number of rows")

    run_concurrently(
        spark, [partial(write_table, spec) for spec in STORED_TABLES.values()]
    )
    if _has_name_overlap(staged_tables, tables):
        raise RuntimeError("the copy holds an original name")
    with new_export(spark, output) as folder:
        releases.rename(staging_dir, folder.rpartition("/")[2])
    return _open_tables(spark, folder)


def read_release(spark: SparkSession, output: str) -> Tables:
    """Read the latest complete export under ``output``."""
    return _open_tables(spark, current_export(spark, output))


def pseudonym(spark: SparkSession, name: Column, key: bytes) -> Column:
    """Compute HMAC-SHA-256 with built-in Spark functions to avoid a Python UDF."""
    key_block = (sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    # Use scalar subqueries: literals would leak the padded keys into logged physical plans.
    inner_key, outer_key = (
        single_row_df(spark, padded=bytes(byte ^ pad for byte in key_block)).scalar()
        for pad in (_INNER_PAD, _OUTER_PAD)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, name.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_digest), 256)


def pseudonym_census(release: Tables) -> DataFrame:
    """Return each pseudonym with its ``in_peers`` flag, ``born`` value and ``mentions`` count."""
    peers = release.peers.selectExpr("nickname", "true AS in_peers", "born")
    mention_counts = (
        mentions(release).groupBy("nickname").agg(F.count("*").alias("mentions"))
    )
    return mention_counts.join(peers, "nickname", "left").selectExpr(
        "nickname AS pseudonym", "in_peers IS TRUE AS in_peers", "born", "mentions"
    )


def _open_tables(spark: SparkSession, folder: str) -> Tables:
    def read_table(name: str) -> DataFrame:
        schema = STORED_TABLES[name].ddl.replace("birthday date", "born string")
        return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")

    return Tables(read_table)


def _has_name_overlap(staged_tables: Tables, tables: Tables) -> bool:
    """Check for shared names, comparing hashes first as they are much shorter than pseudonyms."""

    def overlaps_on(expr: str) -> bool:
        staged, source = (
            mentions(t).selectExpr(f"{expr} AS name").distinct()
            for t in (staged_tables, tables)
        )
        return not staged.join(source, "name").isEmpty()

    return overlaps_on("xxhash64(nickname)") and overlaps_on("nickname")


def _generalise_birthdays(peers: DataFrame, min_group: int) -> DataFrame:
    """Return ``(nickname, born)``. The window runs over monthly counts, not individual peers."""
    birth_months = peers.selectExpr(
        "nickname", "date_format(birthday, 'yyyy-MM') AS month"
    )
    remaining_in_year = (
        f"sum(if(count < {min_group:d}, count, 0)) OVER (PARTITION BY left(month, 4))"
    )
    born_expr = f"""
        CASE WHEN count >= {min_group:d} THEN month
             WHEN {remaining_in_year} >= {min_group:d} THEN left(month, 4)
        END AS born"""
    born_lookup = birth_months.groupBy("month").count().selectExpr("month", born_expr)
    return lookup_join(birth_months, born_lookup, ["month"]).drop("month")
