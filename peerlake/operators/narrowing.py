"""Range filters that prune the scan of a large table to a batch of keys."""

from functools import cached_property, reduce
from itertools import groupby
from operator import attrgetter, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from peerlake.functions.sql import exprs
from peerlake.operators.membership import WORD_BYTES, KeySet, to_bitmap_words

MAX_RANGES = 64

# Spark broadcasts fewer ids than this directly. Larger sets are packed into a bitmap to still fit.
MIN_KEYS_TO_PACK = 10_000

# Bit shifts that group keys into blocks of 1, 16, 256, ... consecutive values.
_SHIFTS = range(0, 64, 4)


class KeyRanges:
    """Ranges covering the integer or date keys in a column of ``df``, which should be cheap to rescan.

    There is one range per non-empty block of values, using the smallest block size that
    ``MAX_RANGES`` allows. A late-arriving or unknown key thus adds a narrow range of its own.
    """

    def __init__(self, df: DataFrame, column: str):
        self._keys = df.select(F.col(column).alias("key")).where("key IS NOT NULL")

    @cached_property
    def _are_dates(self) -> bool:
        return isinstance(self._keys.schema["key"].dataType, DateType)

    @cached_property
    def _blocks(self) -> list[tuple]:
        numeric_key = "unix_date(key)" if self._are_dates else "key"
        blocks = (
            self._keys.select("key", F.explode(F.lit(list(_SHIFTS))).alias("shift"))
            .groupBy("shift", F.expr(f"shiftright(bigint({numeric_key}), shift)"))
            .agg(*exprs("min(key) AS low", "max(key) AS high", "count(*) AS size"))
            .orderBy(F.desc("shift"))
            .take(MAX_RANGES * len(_SHIFTS) + 1)
        )
        finest_ranges = []
        for _, level_blocks in groupby(blocks, attrgetter("shift")):
            ranges = sorted(
                (block.low, block.high, block.size) for block in level_blocks
            )
            if len(ranges) > MAX_RANGES:
                break
            finest_ranges = ranges
        return finest_ranges

    @property
    def _ranges(self) -> list[tuple]:
        return [(low, high) for low, high, _ in self._blocks]

    def nearby(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is in any range. The filter is pushed down to the scan."""
        predicates = (F.col(column).between(low, high) for low, high in self._ranges)
        return df.where(reduce(or_, predicates, F.lit(False)))

    def matching(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is one of the keys."""
        pruned = self.nearby(df, column)
        if (
            not self._are_dates
            and sum(size for *_, size in self._blocks) >= MIN_KEYS_TO_PACK
        ):
            max_words = sum(
                min(size, (high >> 6) - (low >> 6) + 1)
                for low, high, size in self._blocks
            )
            key_set = KeySet(to_bitmap_words(self._keys), max_words * WORD_BYTES)
            if key_set.is_small:
                return key_set.matching(pruned, column).selectExpr(
                    column, f"* EXCEPT ({column})"
                )
        return pruned.join(self._keys.toDF(column), column, "left_semi")
