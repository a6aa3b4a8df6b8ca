"""Sequential pattern mining in the style of PrefixSpan, extending prefixes one item at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.combine import lookup_join, union_all
from peerlake.runtime.scratch import WorkingTable, materialize


def frequent_sequences(sequences: DataFrame, min_support: int) -> DataFrame:
    """Return every ``path``, of any length, whose weighted support is at least ``min_support``.

    A sequence has a ``weight`` and ``steps``, a list of itemsets in which no item occurs twice. It
    supports a path whose items occur in strictly increasing steps. Each path is returned with its
    ``support`` and ``prefix_support``, the support without its last item (null for a single item).

    Only frequent paths are extended, and their identical suffixes are merged, so the cost scales
    with the number of frequent paths rather than the number of all subsequences.
    """
    frontier = WorkingTable(sequences.sparkSession)
    frequent_paths = []
    suffixes = sequences.selectExpr(
        "slice(flatten(steps), 1, 0) AS path",
        "steps",
        "weight",
        "bigint(NULL) AS support",
    )
    while True:
        extended = (
            suffixes.selectExpr("*", "posexplode(steps) AS (at, items)")
            .selectExpr("*", "explode(items) AS item")
            .selectExpr(
                "array_append(path, item) AS path",
                "slice(steps, at + 2, size(steps)) AS steps",
                "weight",
                "support AS prefix_support",
            )
        )
        supports = extended.groupBy("path", "prefix_support").agg(
            F.sum("weight").alias("support")
        )
        frequent_paths.append(
            materialize(supports.where(F.col("support") >= min_support))
        )
        extendable = lookup_join(
            extended.where("size(steps) > 0"),
            frequent_paths[-1].drop("prefix_support"),
            ["path"],
            "inner",
        )
        merged = extendable.groupBy("path", "steps", "support").agg(
            F.sum("weight").alias("weight")
        )
        if not frontier.write(merged, "count(*) AS remainders")["remainders"]:
            frontier.release()
            return union_all(frequent_paths)
        suffixes = frontier.rows
