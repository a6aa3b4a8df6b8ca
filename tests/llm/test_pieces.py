"""Test tokenization of deduplicated chunks against SentencePiece run on the full texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from peerlake.llm import blocks, pieces, queries
from peerlake.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.brute_force import digest
from tests.llm.corpora import to_multiset, stored


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def tangled_rows():
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        " " * 9,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "a",
        "é",
        "漢",
        "😀",
        "\x00",
        "<s>",
        "};",
    ]
    return [(n, "".join(rng.choices(fragments, k=n % 25))) for n in range(1500)]


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, corpus_dir, library):
    encoded = [
        (doc_id, library.encode(text or "")) for doc_id, text in stored(corpus_dir)
    ]
    assert to_multiset(queries.piece_round_trip(spark, corpus_dir)) == to_multiset(
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for doc_id, ids in encoded
    )


@pytest.mark.parametrize("group_rows", [blocks.GROUP_ROWS, 4])
def test_repeated_spaces_and_rare_characters_round_trip(
    documents, library, tangled_rows, monkeypatch, group_rows
):
    monkeypatch.setattr(blocks, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 2000)
    model = PieceModel()
    result = decode_pieces(encode_pieces(documents(tangled_rows), model), model)
    assert sorted(map(tuple, result.collect())) == [
        (doc_id, library.encode(text), text.replace("▁", " "))
        for doc_id, text in tangled_rows
    ]


def test_encoding_is_independent_of_block_boundaries(
    documents, library, tangled_rows, monkeypatch
):
    original_cut_blocks = pieces.cut_blocks
    monkeypatch.setattr(
        pieces, "cut_blocks", lambda rows, _: original_cut_blocks(rows, 3000)
    )
    result = encode_pieces(documents(tangled_rows), PieceModel())
    assert dict(result.collect()) == {
        doc_id: library.encode(text) for doc_id, text in tangled_rows
    }


def test_each_distinct_chunk_is_segmented_once(spark, documents, monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 100)
    chunk_count = spark.sparkContext.accumulator(0)
    original_segment = PieceModel.segment

    def segment_spy(model, chunks):
        chunk_count.add(len(chunks))
        return original_segment(model, chunks)

    monkeypatch.setattr(PieceModel, "segment", segment_spy)
    docs = documents([(n, f"the same words and {n % 7}") for n in range(200)])
    assert len(encode_pieces(docs, PieceModel()).collect()) == 200
    assert chunk_count.value == 4 + 7


def test_decoding_skips_nulls_and_control_ids(spark, library):
    ids = library.encode("so it goes")
    encoded = spark.createDataFrame(
        [(None,), ([],), ([1, *ids, None, 2],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_pieces(encoded, PieceModel()).collect()] == [
        "",
        "",
        "so it goes",
    ]
