"""Aggregate every word or window of a corpus by key and join the result back by position.

Emitting one row per occurrence, with its document and position, would shuffle many times the size
of the corpus. Instead, documents are split into blocks of a few megabytes. Each block sends its
*distinct* keys to hash buckets as one packed request row per bucket. Each reply preserves the key
order of its request and is cogrouped with the block, which has the position of every occurrence.

A frequent key therefore costs one entry per block however often it occurs, and the bucket count
scales with the corpus to keep bucket size bounded. With very many buckets, each packed row holds
few keys, and the plan degrades gracefully to a plain shuffle of pre-aggregated rows.

A hot key that occurs in every block still sends its bucket one request per block. Such skewed
buckets are salted by block. When totals are needed, the rows of each salt are partially aggregated
into a single request for the next aggregation level.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm.arrays import (
    changes,
    to_list_array,
    offsets_to_segment_ids,
    span_sums,
)
from peerlake.llm.staging import StagedTable
from peerlake.llm.texts import from_bytes, raw_bytes, steps
from peerlake.operators.combine import lookup_join

# Approximate maximum number of packed rows from one bucket that a task processes.
GROUP_ROWS = 1 << 21

# Data exchanged between blocks and buckets: a few columns with one list of integers per message.
Payloads = list[pa.ListArray]

_PAYLOAD_SCHEMA = "bucket long, block long, parcel array<binary>"
# Shorter lists are not worth the compression overhead.
_MIN_COMPRESS_BYTES = 512
_COMPRESSED_FLAG = 0x80


class BucketLayout(NamedTuple):
    """Bucket assignment: keys at ``order[offsets[i]:offsets[i + 1]]`` belong to ``buckets[i]``."""

    order: np.ndarray
    offsets: np.ndarray
    buckets: np.ndarray


class Occurrences(Protocol):
    """A block's unsigned 64-bit keys, each with a value and a hash that determines its bucket."""

    keys: np.ndarray
    values: np.ndarray
    routes: np.ndarray


Read = TypeVar("Read", bound=Occurrences)


def cut_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Pack consecutive ``rows`` into compressed ``(block, text_bytes, content)`` blocks.

    ``rows`` must have a ``text`` column. A block's id is derived from its position and content, so
    the same id never refers to different rows.
    """
    schema = "block long, text_bytes long, content binary"
    return rows.mapInArrow(
        lambda batches: _batches_to_blocks(batches, block_bytes), schema
    )


def stage_blocks(rows: DataFrame, block_bytes: int) -> StagedTable:
    """Materialize blocks so that later passes and task retries read identical data."""
    metrics = ("coalesce(sum(text_bytes), 0) AS text_bytes", "count(*) AS blocks")
    return StagedTable(cut_blocks(rows, block_bytes), *metrics)


def bucket_count(spark: SparkSession, total_bytes: int, bucket_bytes: int) -> int:
    """Return how many buckets of ``bucket_bytes`` to use, at least one per shuffle partition."""
    return max(
        -(-total_bytes // bucket_bytes),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def partition_by_bucket(hashes: np.ndarray, buckets: int) -> BucketLayout:
    """Stable-sort 64-bit hashes by bucket."""
    indices = np.arange(len(hashes), dtype=np.uint64)
    tagged = np.sort((hashes >> 32) * buckets >> 32 << 32 | indices).view(np.int64)
    starts = np.flatnonzero(changes(tagged >> 32))
    return BucketLayout(
        tagged & 0xFFFFFFFF, np.append(starts, len(hashes)), tagged[starts] >> 32
    )


def send_requests(
    blocks: DataFrame,
    build_requests: Callable[[pa.RecordBatch], tuple[np.ndarray, Payloads]],
    cut_at: int | None = None,
) -> DataFrame:
    """Return a ``(bucket, block, parcel)`` row for each payload that ``build_requests`` produces.

    If ``cut_at`` is set, ``blocks`` holds raw rows, which the worker packs as ``cut_blocks`` would.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches_to_blocks(batches, cut_at) if cut_at else batches:
            for block, content in zip(batch["block"], batch["content"]):
                buckets, payloads = build_requests(_deserialize(block, content))
                routing_columns = {
                    "bucket": buckets,
                    "block": pa.repeat(block, len(buckets)),
                }
                yield pa.record_batch({**routing_columns, "parcel": _pack(payloads)})
                _release_memory()

    return blocks.mapInArrow(emit_requests, _PAYLOAD_SCHEMA)


def answer_requests(
    requests: DataFrame, num_blocks: int, handler: Callable[..., Payloads]
) -> DataFrame:
    """Compute replies to mutually independent requests from about ``num_blocks`` blocks.

    ``handler`` takes the payload columns of many requests to one bucket and returns a reply per row.
    """
    unskewed_df, skewed_df = _split_skewed_buckets(requests, num_blocks)
    replies = _compute_replies(unskewed_df, handler)
    return (
        replies
        if skewed_df is None
        else replies.union(_compute_replies(skewed_df, handler, "salt"))
    )


def read_replies(replies: pa.Table) -> list[np.ndarray]:
    """Return a block's reply columns in ``BucketLayout`` order, or ``[]`` if it has no replies."""
    payloads = _unpack(replies.sort_by("bucket")["parcel"]) if replies.num_rows else []
    return [column.values.to_numpy() for column in payloads]


def map_blocks_with_results(
    blocks: DataFrame,
    notes: DataFrame,
    finish: Callable[[pa.RecordBatch, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finish`` to each block's rows and the ``notes`` rows with the same block id."""

    def process_block(block: pa.Table, block_results: pa.Table) -> pa.Table:
        _release_memory()
        if not block.num_rows:
            return pa.table({})
        return finish(
            _deserialize(block["block"][0], block["content"][0]), block_results
        )

    # New column ids avoid an ambiguous self-join when `notes` is derived from `blocks`.
    notes = notes.toDF(*notes.columns)
    return (
        blocks.groupBy("block")
        .cogroup(notes.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def aggregate_by_key(
    blocks: StagedTable,
    read: Callable[[pa.RecordBatch], Read],
    combine: np.ufunc,
    finish: Callable[[Read, np.ndarray], pa.Table],
    schema: str,
    bucket_bytes: int,
) -> DataFrame:
    """Aggregate values by key across the corpus and join the totals back to every block.

    ``finish`` receives the output of ``read`` for a block and the corpus-wide total for each
    occurrence. Each bucket handles the keys from ``bucket_bytes`` of text.
    """
    num_buckets = bucket_count(
        blocks.rows.sparkSession, blocks.measured["text_bytes"], bucket_bytes
    )

    def build_requests(rows: pa.RecordBatch) -> tuple[np.ndarray, Payloads]:
        occurrences = read(rows)
        key_indices, values, _ = _reduce_by_key(
            occurrences.keys, occurrences.values, combine
        )
        order, offsets, bucket_ids = partition_by_bucket(
            occurrences.routes[key_indices], num_buckets
        )
        return bucket_ids, _encode_keyed_payloads(
            offsets, occurrences.keys[key_indices[order]], values[order]
        )

    def join_back(rows: pa.RecordBatch, replies: pa.Table) -> pa.Table:
        occurrences = read(rows)
        key_indices, totals, group_ids = _reduce_by_key(
            occurrences.keys, occurrences.values, combine
        )
        if len(totals):
            totals[
                partition_by_bucket(occurrences.routes[key_indices], num_buckets).order
            ] ^= read_replies(replies)[0]
        return finish(occurrences, totals[group_ids])

    replies = StagedTable(
        _aggregate_requests(
            send_requests(blocks.rows, build_requests),
            blocks.measured["blocks"],
            combine,
        )
    )
    return map_blocks_with_results(blocks.rows, replies.rows, join_back, schema)


def _encode_keyed_payloads(
    offsets: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> Payloads:
    """Build key-value payloads, delta-encoding each one's ascending keys so they take fewer bits."""
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return [to_list_array(offsets, deltas), to_list_array(offsets, values)]


class _KeyTotals:
    """The distinct ``keys`` in a set of key-value payloads and their aggregated ``totals``."""

    def __init__(
        self, combine: np.ufunc, key_deltas: pa.ListArray, value_lists: pa.ListArray
    ):
        self._offsets = value_lists.offsets.to_numpy()
        self._values = value_lists.values.to_numpy()
        starts = self._offsets[offsets_to_segment_ids(self._offsets)]
        keys = span_sums(key_deltas.values.to_numpy(), starts, slice(1, None))
        key_indices, self.totals, self._groups = _reduce_by_key(
            keys, self._values, combine
        )
        self.keys = keys[key_indices]

    def corrections(self) -> Payloads:
        """Return the XOR of each input value with its key's total.

        Most keys occur in only one block, so their correction is zero and compresses well.
        """
        return [to_list_array(self._offsets, self.totals[self._groups] ^ self._values)]


def _aggregate_requests(
    requests: DataFrame, num_senders: int, combine: np.ufunc
) -> DataFrame:
    """Return the XOR corrections that convert each request's values into global per-key totals."""
    unskewed_df, skewed_df = _split_skewed_buckets(requests, num_senders)
    replies = _compute_replies(
        unskewed_df, lambda *payloads: _KeyTotals(combine, *payloads).corrections()
    )
    if skewed_df is None:
        return replies

    def partial_aggregate(request_group: pa.Table) -> pa.Table:
        key_totals = _KeyTotals(combine, *_unpack(request_group["parcel"]))
        payload = _pack(
            _encode_keyed_payloads(
                np.array([0, len(key_totals.keys)]), key_totals.keys, key_totals.totals
            )
        )
        routing_columns = {
            "bucket": request_group["bucket"][:1],
            "block": request_group["salt"][:1],
        }
        return pa.table({**routing_columns, "parcel": payload})

    def propagate_totals(request_group: pa.Table, reply: pa.Table) -> pa.Table:
        key_totals = _KeyTotals(combine, *_unpack(request_group["parcel"]))
        key_totals.totals ^= read_replies(reply)[0]
        return _build_reply_table(request_group, key_totals.corrections())

    salted_groups = skewed_df.groupBy("bucket", "salt")
    parent_replies = _aggregate_requests(
        salted_groups.applyInArrow(partial_aggregate, _PAYLOAD_SCHEMA),
        -(-num_senders // GROUP_ROWS),
        combine,
    )
    reply_groups = StagedTable(parent_replies).rows.groupBy("bucket", "block")
    return replies.union(
        salted_groups.cogroup(reply_groups).applyInArrow(
            propagate_totals, _PAYLOAD_SCHEMA
        )
    )


def _split_skewed_buckets(
    requests: DataFrame, num_senders: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split requests into those for buckets that fit in one task and those for skewed buckets.

    The second DataFrame has an extra ``salt`` column, or is ``None`` if no bucket is skewed.
    """
    if num_senders <= GROUP_ROWS:
        return requests, None
    requests = StagedTable(requests).rows
    salt_counts = requests.groupBy("bucket").agg(
        F.ceil(F.count("*") / GROUP_ROWS).alias("salts")
    )
    skewed_buckets = StagedTable(salt_counts.where("salts > 1"), "count(*) AS buckets")
    if not skewed_buckets.measured["buckets"]:
        return requests, None
    salted_df = lookup_join(
        requests, skewed_buckets.rows, ["bucket"], "inner"
    ).selectExpr(*requests.columns, "pmod(xxhash64(block, salts), salts) AS salt")
    return (
        lookup_join(requests, skewed_buckets.rows, ["bucket"], "left_anti"),
        salted_df,
    )


def _compute_replies(
    requests: DataFrame, handler: Callable[..., Payloads], *salt_columns: str
) -> DataFrame:
    def process_group(request_group: pa.Table) -> pa.Table:
        return _build_reply_table(
            request_group, handler(*_unpack(request_group["parcel"]))
        )

    return requests.groupBy("bucket", *salt_columns).applyInArrow(
        process_group, _PAYLOAD_SCHEMA
    )


def _build_reply_table(requests: pa.Table, payloads: Payloads) -> pa.Table:
    replies = requests.select(["bucket", "block"]).append_column(
        "parcel", _pack(payloads)
    )
    _release_memory()
    return replies


def _batches_to_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    hasher = blake2b(b"%d" % TaskContext.get().partitionId(), digest_size=8)
    for batch in batches:
        for chunk in steps(batch["text"], block_bytes):
            content = _serialize(batch[chunk])
            hasher.update(content)
            yield pa.record_batch(
                {
                    "block": [int.from_bytes(hasher.digest(), signed=True)],
                    "text_bytes": [batch["text"][chunk].nbytes],
                    "content": [content],
                }
            )
            _release_memory()


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reduce ``values`` by key, ordering the groups by ascending key.

    Returns one input index per group, each group's reduced value, and each input's group id.
    """
    order = np.argsort(keys)
    is_group_start = changes(keys[order])
    group_ids = np.empty(len(keys), np.int32)
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return (
        order[is_group_start],
        combine.reduceat(values[order], np.flatnonzero(is_group_start)),
        group_ids,
    )


def _release_memory() -> None:
    """Release unused Arrow pool memory, which would otherwise keep even idle workers at peak usage."""
    pa.default_memory_pool().release_unused()


def _serialize(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return zstandard.compress(sink.getvalue())


def _deserialize(block: pa.Int64Scalar, content: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a block's rows and append its id as a ``block`` column."""
    rows = pa.ipc.open_stream(
        zstandard.decompress(content.as_buffer())
    ).read_next_batch()
    return rows.append_column("block", pa.repeat(block, len(rows)))


def _pack(payloads: Payloads) -> pa.ListArray:
    """Encode payloads as one list of binary values per row, with an entry for each column."""
    indices = np.arange(len(payloads) * len(payloads[0])).reshape(len(payloads), -1).T
    entries = pa.concat_arrays(list(map(_pack_column, payloads))).take(indices.ravel())
    return to_list_array(len(payloads) * np.arange(len(indices) + 1), entries)


def _unpack(rows: pa.ChunkedArray) -> Payloads:
    columns = (
        pc.list_element(rows, index).combine_chunks() for index in range(len(rows[0]))
    )
    return list(map(_unpack_column, columns))


def _pack_column(column: pa.ListArray) -> pa.BinaryArray:
    """Encode each list as an item-size header followed by its bytes.

    Data that gets compressed is byte-shuffled first, so bytes of equal significance are contiguous.
    """
    values = column.values.to_numpy()
    offsets = column.offsets.to_numpy()
    width = values.itemsize
    data = values.view(np.uint8)
    if len(data) <= _MIN_COMPRESS_BYTES * len(column):
        return pc.binary_join_element_wise(
            bytes([width]), from_bytes(data, offsets * width), b""
        )
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_planes = data.reshape(-1, width).T
    return pa.array(
        bytes([width | _COMPRESSED_FLAG])
        + compress(np.ascontiguousarray(byte_planes[:, start:end]))
        for start, end in pairwise(offsets.tolist())
    )


def _unpack_column(packed: pa.BinaryArray) -> pa.ListArray:
    """Decode the output of ``_pack_column`` into lists of signed integers."""
    headers, _ = raw_bytes(pc.binary_slice(packed, 0, 1))
    width = int(headers[0]) & ~_COMPRESSED_FLAG
    is_compressed = pa.array(headers >= _COMPRESSED_FLAG)
    bodies = pc.binary_replace_slice(packed, 0, 1, b"")
    decompress = zstandard.ZstdDecompressor().decompress
    decompressed = [
        np.stack(
            np.frombuffer(decompress(body), np.uint8).reshape(width, -1), axis=1
        ).tobytes()
        for body in bodies.filter(is_compressed).to_pylist()
    ]
    bodies = pc.replace_with_mask(
        bodies, is_compressed, pa.array(decompressed, bodies.type)
    )
    data, offsets = raw_bytes(bodies)
    return to_list_array(offsets // width, data.view(f"<i{width}"))
