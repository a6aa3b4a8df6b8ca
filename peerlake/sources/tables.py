"""The collection of input tables for jobs and reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from peerlake.operators.numbering import id_range
from peerlake.schema import SCHEMAS


class Tables:
    """Lazily loaded tables, accessed as ``tables.checks`` or ``tables["checks"]``.

    File-backed subclasses can override ``id_range`` and ``near`` to avoid a full scan.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **dataframes: DataFrame) -> "Tables":
        """Create a table collection from arbitrary named DataFrames."""
        return cls(dataframes.__getitem__)

    def latest(self) -> "Tables":
        """Return a new collection that reloads the tables to pick up newly written data."""
        return Tables(self._open_table)

    def id_range(self, name: str) -> tuple[int, ...]:
        """Return the min and max id in a table's first column, or ``()`` if there are no ids."""
        return id_range(self[name], self[name].columns[0])

    def last_id(self, name: str) -> int:
        """Return the maximum id of a table, or 0 if it is empty."""
        return max(self.id_range(name), default=0)

    def near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the table's rows that match the distinct keys in ``keys_df``."""
        return self[name]

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join a table with ``keys_df``, using all columns of ``keys_df`` as the join key."""
        return self.near(name, keys_df).join(keys_df, keys_df.columns, "left_semi")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]
