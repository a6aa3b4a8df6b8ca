"""An exact Jaccard self-join on word shingles, as a blocked sparse matrix product.

The pairwise intersection sizes are ``A @ A.T``, where ``A`` has a row per distinct shingle set and
a column per shingle. Bounds derived from the set sizes prune most of the computation:

* Columns with a single entry are dropped, as are rows with too few remaining columns to match.
* Prefix filtering: with columns ordered rarest first, similar rows must share a column among the
  leading columns of both, called their *prefix*.
* Rows are partitioned into blocks of bounded size. Two blocks are multiplied only if their prefixes
  share a column and the rows containing it are close enough in size. Only rows with such a column
  in their own prefix are shuffled to that product.

Each product emits link counts and a spanning forest rather than the matching pairs.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.sql import exprs
from peerlake.llm.arrays import (
    changes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    rabin_karp,
    concat_ranges,
    span_sums,
)
from peerlake.llm.blocks import aggregate_by_key, stage_blocks
from peerlake.llm.documents import (
    pack_source_row,
    id_sort_key,
    tiebreak_hash,
    unpack_source_row,
    sanitize_text,
)
from peerlake.llm.staging import StagedTable
from peerlake.llm.texts import flatten_bytes, from_bytes, split_words
from peerlake.operators.combine import lookup_join
from peerlake.operators.graph.components import connected_components

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
# Approximate limits on the number of entries and rows per matrix block.
MATRIX_BLOCK_ENTRIES = 1 << 19
MATRIX_BLOCK_ROWS = 1 << 9

_PANEL_COLUMNS = 4096


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Cluster documents by linking shingle sets with a Jaccard similarity of ``threshold`` or more.

    Texts are split on whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. A null text, or one without words, has no shingles and no links.
    Shingles are compared by 64-bit hash, and the threshold is checked with integer arithmetic.

    Returns the ``carry`` columns with ``n_shingles``, ``n_links`` (the number of other linked rows,
    including exact duplicates and repeated rows), ``component_id`` (the smallest id in the
    connected component) and ``kept``. Exactly one row per component is kept: the one with the
    smallest id (nulls last), with ties broken by the lowest hash of its text and ``carry`` columns.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    rows = _build_incidence_matrix(docs, carry, shingle_words, min_similarity)

    # Collapse identical shingle sets into one matrix row, so duplicates add no multiplication cost.
    matrix = StagedTable(
        rows.where("size(columns) > 0")
        .groupBy("set_key", "size")
        .agg(
            *exprs(
                "min(row_no) AS node",
                "count(*) AS copies",
                "min((rank, tie, row_no, doc_id)) AS keeper",
                "first(columns) AS columns",
            )
        )
    ).rows
    clusters = _assign_clusters(matrix, _multiply_blocks(matrix, min_similarity))
    is_unmatched = F.col("keeper").isNull()
    return unpack_source_row(
        lookup_join(rows, clusters, ["set_key"]),
        n_shingles=F.col("size"),
        component_id=F.when(is_unmatched, F.col("doc_id")).otherwise(
            F.col("keeper.doc_id")
        ),
        n_links=F.coalesce("links", F.lit(0)),
        kept=is_unmatched | (F.col("row_no") == F.col("keeper.row_no")),
    )


def _build_incidence_matrix(
    docs: DataFrame, carry: Sequence[str], shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's set key and size and, if it can match, shared columns rarest first."""
    metadata = F.struct(
        pack_source_row(carry),
        F.col("doc_id").cast("long").alias("doc_id"),
        id_sort_key().alias("rank"),
        tiebreak_hash(F.col("text"), pack_source_row(carry)).alias("tie"),
    )
    texts = docs.select(metadata.alias("about"), sanitize_text().alias("text"))
    blocks = stage_blocks(texts, BLOCK_BYTES)
    shingle_sets = aggregate_by_key(
        blocks,
        read=lambda block: _ShingleSets(block, shingle_words),
        combine=np.add,
        finish=lambda shingles, frequencies: shingles.matrix_rows(
            frequencies, threshold
        ),
        schema=texts.selectExpr(
            "about",
            "binary(NULL) AS set_key",
            "bigint(NULL) AS size",
            "CAST(NULL AS array<long>) AS columns",
        ).schema,
        bucket_bytes=BUCKET_BYTES,
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    rows = StagedTable(
        shingle_sets.select("about.*", "set_key", "size", "columns", row_no)
    ).rows
    blocks.release()
    return rows


def _multiply_blocks(matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Multiply candidate block pairs, returning ``(node, root, links)`` per pair and linked row."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap = f"(size * {numerator} + {denominator - 1}) div {denominator}"
    prefix = f"slice(columns, 1, int(size(columns) - {min_overlap} + 1))"
    prefixes = matrix.selectExpr("node", "size", f"explode({prefix}) AS column")
    shared_columns = prefixes.groupBy("column").count().where("count > 1")
    prefixes = StagedTable(
        lookup_join(prefixes, shared_columns, ["column"], "inner")
    ).rows
    assignments = _assign_blocks(prefixes)

    size_ranges = (
        prefixes.join(assignments, "node")
        .groupBy("column", "block")
        .agg(F.min("size"), F.max("size"))
    )
    candidate_pairs = lookup_join(
        size_ranges.toDF("column", "left", "left_min", "left_max"),
        size_ranges.toDF("column", "right", "right_min", "right_max"),
        ["column"],
        "inner",
    ).where(
        f"left <= right AND left_max * {denominator} >= right_min * {numerator} "
        f"AND right_max * {denominator} >= left_min * {numerator}"
    )
    # These lists are bounded: two blocks cannot share more columns than either has entries.
    operands = (
        candidate_pairs.groupBy("left", "right")
        .agg(F.expr("collect_list(column) FILTER (WHERE left < right) AS common"))
        .selectExpr("*", "explode(array_distinct(array(left, right))) AS block")
    )
    products = (
        matrix.select("node", "size", "copies", "columns")
        .join(assignments, "node")
        .join(operands, "block")
        .where(f"left = right OR arrays_overlap({prefix}, common)")
        .drop("common")
        .groupBy("left", "right")
        .applyInArrow(
            lambda rows: _link_similar_pairs(rows, threshold),
            "node long, root long, links long",
        )
    )
    return StagedTable(products).rows


def _assign_blocks(prefixes: DataFrame) -> DataFrame:
    """Return ``(node, block)``, grouping by most frequent prefix column and salting large groups.

    The assignment does not affect which links are found. It co-locates near-duplicates and rows
    that share a frequent column, which keeps the number of block products small.
    """
    min_weight = MATRIX_BLOCK_ENTRIES // MATRIX_BLOCK_ROWS
    members = prefixes.groupBy("node").agg(
        *exprs(
            "max((count, column)).column AS family",
            f"greatest(max(size), {min_weight}) AS w",
        )
    )
    salt_counts = members.groupBy("family").agg(
        F.expr(f"ceil(sum(w) / {MATRIX_BLOCK_ENTRIES}) AS parts")
    )
    assignments = lookup_join(members, salt_counts, ["family"], "inner").selectExpr(
        "node", "xxhash64(family, pmod(xxhash64(node), parts)) AS block"
    )
    return StagedTable(assignments).rows


def _assign_clusters(matrix: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(set_key, links, keeper)``, where ``keeper`` is the component's canonical row."""
    edges = products.where("node <> root").selectExpr(
        "stack(2, node, root, root, node) AS (source, target)"
    )
    degrees = products.groupBy("node").agg(F.sum("links").alias("links"))
    members = (
        matrix.join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "set_key",
            "keeper",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(component, node) AS component",
        )
    )
    members = StagedTable(members).rows
    canonical_rows = members.groupBy("component").agg(F.min("keeper").alias("keeper"))
    return lookup_join(members.drop("keeper"), canonical_rows, ["component"]).drop(
        "component"
    )


class _ShingleSets:
    """The distinct shingles of each text in a block, used to count document frequencies."""

    def __init__(self, rows: pa.RecordBatch, shingle_words: int):
        self._about = rows["about"]
        words = split_words(flatten_bytes(pc.ascii_lower(rows["text"])))
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        row_indices = offsets_to_segment_ids(lengths_to_offsets(counts))
        hashes = rabin_karp(
            words.hashes,
            starts,
            starts + np.minimum(lengths, shingle_words)[row_indices],
        )

        dedup_keys = hashes + mix64(np.arange(len(rows)))[row_indices]
        order = np.argsort(dedup_keys)
        is_first = np.ones(len(dedup_keys), bool)
        is_first[order[~changes(dedup_keys[order])]] = False
        self._owners = row_indices[is_first]
        self.keys = self.routes = hashes[is_first]
        self.values = np.ones(len(self.keys), np.int64)

    def matrix_rows(self, frequencies: np.ndarray, threshold: Fraction) -> pa.Table:
        offsets = np.searchsorted(self._owners, np.arange(len(self._about) + 1))
        starts = offsets[:-1]
        ends = offsets[1:]
        sizes = np.diff(offsets)
        key_halves = [
            span_sums(hashes, starts, ends) for hashes in (self.keys, mix64(self.keys))
        ]
        set_keys = np.column_stack(key_halves).view(np.uint8).ravel()

        shared_counts = span_sums(frequencies > 1, starts, ends)
        can_link = shared_counts * threshold.denominator >= sizes * threshold.numerator
        entries = np.flatnonzero((frequencies > 1) & can_link[self._owners])
        columns = self.keys[entries].view(np.int64)
        frequency_order = np.lexsort(
            (columns, frequencies[entries], self._owners[entries])
        )
        return pa.table(
            {
                "about": self._about,
                "set_key": from_bytes(set_keys, 16 * np.arange(len(offsets))),
                "size": sizes,
                "columns": to_list_array(
                    lengths_to_offsets(shared_counts * can_link),
                    columns[frequency_order],
                ),
            }
        )


def _link_similar_pairs(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Multiply two blocks, or one block by itself, and link the pairs that meet the threshold."""
    nodes, sizes, copies, blocks = (
        rows[name].to_numpy() for name in ("node", "size", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == rows[side][0].as_py()) for side in ("left", "right")
    )
    overlaps = _count_overlaps(rows["columns"].combine_chunks(), left, right)
    unions = sizes[left, None] + sizes[right] - overlaps
    is_similar = overlaps * threshold.denominator >= unions * threshold.numerator
    src, dst = np.nonzero(
        np.triu(is_similar, 1) if len(left) == len(rows) else is_similar
    )
    src, dst = left[src], right[dst]

    degrees = np.bincount(src, copies[dst], len(rows)) + np.bincount(
        dst, copies[src], len(rows)
    )
    components = _connected_components(len(rows), src, dst)
    roots = nodes.copy()
    np.minimum.at(roots, components, nodes)
    result = pa.table(
        {"node": nodes, "root": roots[components], "links": degrees.astype(np.int64)}
    )
    return result.filter(degrees > 0)


def _count_overlaps(
    columns: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count shared columns per ``left`` and ``right`` row pair, one column panel at a time."""
    entries = columns.flatten().to_numpy()
    order = np.argsort(entries)
    is_first = changes(entries[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    row_indices = columns.value_parent_indices().to_numpy()[order[is_shared]]
    panel_ids, col_indices = np.divmod(
        np.cumsum(is_first[is_shared]) - 1, _PANEL_COLUMNS
    )

    overlaps = np.zeros((len(left), len(right)), np.int64)
    splits = np.flatnonzero(changes(panel_ids))[1:]
    for panel_rows, panel_cols in zip(
        np.split(row_indices, splits), np.split(col_indices, splits)
    ):
        panel = np.zeros((len(columns), panel_cols.max(initial=0) + 1), np.float32)
        panel[panel_rows, panel_cols] = 1
        overlaps += (panel[left] @ panel[right].T).astype(np.int64)
    return overlaps


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, given edges ``(src, dst)``."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels
