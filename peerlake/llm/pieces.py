"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

A *chunk* is a run of whitespace markers plus the following word. If no piece in the vocabulary has
a marker after a non-marker character, no piece crosses a chunk boundary, so a text's token ids are
the concatenation of its chunks' ids. Each distinct chunk in the corpus is then tokenized only once.
"""

import os
import re
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from peerlake.llm.arrays import hash_spans, to_list_array, lengths_to_offsets
from peerlake.llm.blocks import (
    Payloads,
    answer_requests,
    bucket_count,
    cut_blocks,
    partition_by_bucket,
    read_replies,
    map_blocks_with_results,
    send_requests,
)
from peerlake.llm.documents import sanitize_text
from peerlake.llm.texts import from_bytes, raw_bytes, steps

BLOCK_BYTES = 16 << 20
BUCKET_BYTES = 16 << 20

_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceModel:
    """A SentencePiece model that is read on the driver and serialized to the executors.

    ``path`` defaults to ``piece_bpe_32k.model`` in the directory set by ``TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        self._proto = Path(path).read_bytes()

    def __getstate__(self) -> dict[str, bytes]:
        return {"_proto": self._proto}

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    def require_independent_chunks(self) -> None:
        """Raise ``ValueError`` if encoding by chunk could differ from encoding the whole text."""
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        if any(re.search(f"[^{_MARKER}]{_MARKER}", piece) for piece in pieces):
            raise ValueError("pieces of this model cross whitespace markers")
        probe = (
            "  "
            + "".join(map(chr, chain(range(1, 0xD800), range(0xE000, 0x10000))))
            + "  "
        )
        if self._processor.normalize(probe) != f" {probe}".replace(" ", _MARKER):
            raise ValueError(
                "this model does more to a text than mark its start and its spaces"
            )

    def segment(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each chunk.

        The leading space is stripped because SentencePiece adds it back, except for empty input.
        """
        marker_ids = [self._processor.piece_to_id(_MARKER)]
        batches = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in steps(chunks):
            words = [
                chunk[1:]
                for chunk in chunks[batch_slice].to_numpy(zero_copy_only=False)
            ]
            ids = [
                tokens or marker_ids
                for tokens in self._processor.encode(words, num_threads=1)
            ]
            offsets = lengths_to_offsets(list(map(len, ids)))
            batches.append(
                to_list_array(offsets, np.fromiter(chain.from_iterable(ids), np.int32))
            )
        return pa.concat_arrays(batches)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text. Null lists are treated as empty."""
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        texts = [
            self._processor.decode(flat_ids[start:end].tolist())
            for start, end in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())


def encode_pieces(
    docs: DataFrame, model: PieceModel, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the SentencePiece token ``ids`` of each text, without BOS or EOS.

    The distinct chunks of all blocks are bucketed by hash, tokenized once, and joined back to the
    positions where they occur. With ``round_trip``, a ``decoded`` column holds the decoded text.
    Null and empty texts produce no ids, duplicate rows are each encoded, and other columns are
    ignored.
    """
    model.require_independent_chunks()
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    num_rows, total_bytes = docs.selectExpr(
        "count(*)", "nvl(sum(octet_length(text)), 0)"
    ).first()
    num_buckets = bucket_count(docs.sparkSession, total_bytes, BUCKET_BYTES)
    batch_rows = int(
        docs.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    num_blocks = total_bytes // BLOCK_BYTES + (
        num_rows // batch_rows if batch_rows > 0 else 0
    )
    # Sorting makes block boundaries deterministic across task retries, so no staging is needed.
    texts = texts.sortWithinPartitions("doc_id", "text")

    def build_requests(block: pa.RecordBatch) -> tuple[np.ndarray, Payloads]:
        return _Chunks(block["text"], num_buckets).requests()

    def encode_bucket(lengths: pa.ListArray, data: pa.ListArray) -> Payloads:
        chunks = from_bytes(
            data.values.to_numpy(), lengths_to_offsets(lengths.values.to_numpy())
        )
        encoded = chunks.dictionary_encode()
        offsets = lengths.offsets.to_numpy()
        ids = model.segment(encoded.dictionary).take(encoded.indices)
        id_offsets = ids.offsets.to_numpy()[offsets]
        return [
            to_list_array(offsets, ids.value_lengths()),
            to_list_array(id_offsets, ids.values),
        ]

    def assemble_ids(block: pa.RecordBatch, replies: pa.Table) -> pa.Table:
        chunks = _Chunks(block["text"], num_buckets)
        if reply := read_replies(replies):
            lookup_table = to_list_array(lengths_to_offsets(reply[0]), reply[1])
        else:
            # Tokenize locally: Spark may partition a derived input differently on recomputation.
            lookup_table = model.segment(chunks.distinct)
        ids = chunks.ids_by_position(lookup_table)
        decoded = (
            {"decoded": pa.chunked_array(map(model.decode, ids.chunks))}
            if round_trip
            else {}
        )
        return pa.table({"doc_id": block["doc_id"], "ids": ids, **decoded})

    replies = answer_requests(
        send_requests(texts, build_requests, cut_at=BLOCK_BYTES),
        num_blocks,
        encode_bucket,
    )
    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return map_blocks_with_results(
        cut_blocks(texts, BLOCK_BYTES), replies, assemble_ids, schema
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``. Null ids are skipped."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn("decoded", decode(F.array_compact("ids")))


class _Chunks:
    """A block's dictionary-encoded chunks, with the ``distinct`` values ordered by bucket."""

    def __init__(self, texts: pa.Array, buckets: int):
        splits = [_split_chunks(texts[batch_slice]) for batch_slice in steps(texts)]
        encoded = (
            pa.chunked_array(chunks for chunks, _ in splits)
            .dictionary_encode()
            .combine_chunks()
        )
        data, bounds = raw_bytes(encoded.dictionary)
        hashes = hash_spans(data, bounds[:-1], bounds[1:])
        order, self._shares, self._buckets = partition_by_bucket(hashes, buckets)
        self.distinct = encoded.dictionary.take(order)
        self._entries = (
            np.argsort(order).astype(np.int32).take(encoded.indices.to_numpy())
        )
        self._text_offsets = [offsets for _, offsets in splits]

    def requests(self) -> tuple[np.ndarray, Payloads]:
        data, offsets = raw_bytes(self.distinct)
        lengths = np.diff(offsets).astype(np.int32)
        return self._buckets, [
            to_list_array(self._shares, lengths),
            to_list_array(offsets[self._shares], data),
        ]

    def ids_by_position(self, table: pa.ListArray) -> pa.ChunkedArray:
        """Assemble each text's token ids from the per-chunk lookup ``table``, in small batches."""
        batches, start = [], 0
        for offsets in self._text_offsets:
            token_ids = table.take(self._entries[start : start + offsets[-1]])
            batches.append(
                to_list_array(token_ids.offsets.to_numpy()[offsets], token_ids.values)
            )
            start += offsets[-1]
        return pa.chunked_array(batches)


def _split_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the chunks of ``texts``, with markers replaced by spaces, and per-text offsets."""
    normalized = pc.replace_substring(texts.cast(pa.string()), _MARKER, " ")
    prefix = pc.if_else(pc.equal(normalized, ""), "", " ")
    data, offsets = raw_bytes(pc.binary_join_element_wise(prefix, normalized, ""))

    is_space = data == ord(" ")
    is_chunk_start = np.zeros(len(data) + 1, bool)
    is_chunk_start[1:-1] = is_space[1:] > is_space[:-1]
    is_chunk_start[offsets] = True
    starts = np.flatnonzero(is_chunk_start)
    return from_bytes(data, starts), np.searchsorted(starts, offsets)
