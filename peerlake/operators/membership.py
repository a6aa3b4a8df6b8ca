"""Set membership filters for large tables that avoid a shuffle where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from peerlake.runtime.scratch import WorkingTable

# Broadcast threshold for a set: about a million names, or 64 times two million contiguous ids.
MAX_BROADCAST_BYTES = 32 << 20
WORD_BYTES = 16

# Number of bits in a bitmap filter, regardless of how many keys it is built from.
_BITMAP_FILTER_BITS = 1 << 26


def to_bitmap_words(ids: DataFrame) -> DataFrame:
    """Pack a single integer column into a bitmap with one ``(_word, _bits)`` row per 64-bit word."""
    bits = F.expr("bit_or(shiftleft(1L, int(id & 63))) AS _bits")
    non_null_ids = ids.toDF("id").where("id IS NOT NULL")
    return non_null_ids.groupBy(F.expr("bigint(id) >> 6 AS _word")).agg(bits)


class KeySet:
    """A set of distinct keys, stored in ``df`` in at most ``size`` bytes. Null is never a member.

    A set too large to broadcast falls back to a shuffle join, in which Spark can split a hot key.
    """

    def __init__(self, df: DataFrame, size: int):
        self._rows = df
        self._has_words = "_bits" in df.columns
        self.is_empty = not size
        self.is_small = size <= MAX_BROADCAST_BYTES

    @classmethod
    def of(cls, keys: DataFrame, but_not: DataFrame | None = None) -> "KeySet":
        """Materialize a set from the single-column ``keys``, excluding values in ``but_not``."""
        if isinstance(keys.schema[0].dataType, IntegralType):
            df, row_bytes = to_bitmap_words(keys), WORD_BYTES
            if but_not is not None:
                df = (
                    df.join(
                        to_bitmap_words(but_not).toDF("_word", "others"),
                        "_word",
                        "left",
                    )
                    .selectExpr("_word", "_bits & ~coalesce(others, 0L) AS _bits")
                    .where("_bits <> 0")
                )
        else:
            # Avoid an anti-join: Spark would push it below the aggregation and shuffle every row.
            df = keys.toDF("_word").selectExpr("_word", "true AS wanted")
            if but_not is not None:
                df = df.union(but_not.selectExpr("*", "false"))
            df = df.groupBy("_word").agg(F.expr("bool_and(wanted) AS wanted"))
            df = df.where("wanted AND _word IS NOT NULL").drop("wanted")
            row_bytes = f"{WORD_BYTES} + octet_length(string(_word))"
        table = WorkingTable(keys.sparkSession)
        size = table.write(df, f"coalesce(sum({row_bytes}), 0) AS size")["size"]
        return cls(table.rows, size)

    def flag(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that indicates whether ``column`` is in the set."""
        if self.is_empty:
            return df.withColumn(flag_col, F.lit(False))
        join_key, is_member = column, "_word IS NOT NULL"
        if self._has_words:
            join_key = f"bigint({column}) >> 6"
            is_member = f"(bit_get(_bits, int({column} & 63)) = 1) IS TRUE"
        keys = F.broadcast(self._rows) if self.is_small else self._rows
        return (
            df.join(keys, F.expr(f"_word = ({join_key})"), "left")
            .withColumn(flag_col, F.expr(is_member))
            .drop("_word", "_bits")
        )

    def matching(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is in the set."""
        return (
            self.flag(df, column, "_is_member").where("_is_member").drop("_is_member")
        )

    def others(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is not in the set."""
        return (
            self.flag(df, column, "_is_member")
            .where("NOT _is_member")
            .drop("_is_member")
        )


class BitmapFilter:
    """A bounded-size bitmap over the hashes of ``keys``, used to prefilter a table before a join.

    Every row that matches a key on ``join_cols``, which must have the same types on both sides,
    passes, along with a few false positives. Follow it with an inner or outer join, because Spark
    would push a semi-join below the filter.
    """

    def __init__(self, keys: DataFrame, join_cols: Sequence[str]):
        self._hole = f"pmod(xxhash64({', '.join(join_cols)}), {_BITMAP_FILTER_BITS})"
        self._holes = KeySet(
            to_bitmap_words(keys.selectExpr(self._hole)),
            _BITMAP_FILTER_BITS // 64 * WORD_BYTES,
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a key."""
        return self._holes.matching(df, self._hole)

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which cannot match any key."""
        return self._holes.others(df, self._hole)
