"""Tests for the streaming tokenizer against the SentencePiece encoder and decoder."""

import io
import itertools
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from wordtide.llm.piece_model import PieceModel
from wordtide.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from wordtide.llm.tokenizing import vocabulary_path


@pytest.fixture(scope="module")
def model_path():
    return vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel(Path(model_path).read_bytes())


def build_unigram_model_file(scores, piece_type=1):
    """Build a unigram model file with synthetic pieces by encoding the protobuf manually."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, type_id):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, type_id),
        )

    pieces = [encode_piece(text, score, piece_type) for text, score in scores.items()]
    return b"".join(
        [encode_piece("<unk>", 0, 2), *pieces, encode_field(2, b"\x18\x01")]
    )


def test_bpe_ids_match_sentencepiece(model):
    @settings(deadline=None, database=None, max_examples=400)
    @given(st.text(" \n-=.aehinrst01é日😀", max_size=120) | st.text(max_size=30))
    def assert_ids_match(text):
        normalized = model.processor.normalize(text)
        assert list(model.encode(normalized)) == model.processor.encode(text)

    assert_ids_match()
    text = generate_text(0, 3000)
    assert list(
        model.encode(model.processor.normalize(text))
    ) == model.processor.encode(text)


def test_unigram_ids_match_sentencepiece():
    rng = random.Random(0)
    pieces = {"".join(rng.choices("abc", k=rng.randint(2, 6))) for _ in range(80)}
    pieces = sorted(pieces | {"a", "b", "▁", "▁a", "▁cb"})
    # Scores are multiples of a power of two, so their sums are exact in both float32 and float64.
    model = PieceModel(
        build_unigram_model_file({p: -rng.randint(64, 640) / 64 for p in pieces})
    )
    texts = [
        "".join(rng.choices("aaabbbccc dé", k=rng.randint(0, 300))) for _ in range(200)
    ]
    expected = model.processor.encode(texts)
    assert [
        list(model.encode(model.processor.normalize(text))) for text in texts
    ] == expected
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


def test_encoder_streams_ids_with_bounded_lookahead(model):
    source = io.StringIO("".join(filter(str.isalpha, generate_text(1, 3000))))
    encoded_chars = 0
    for token_id in model.encode(iter(lambda: source.read(1), "")):
        encoded_chars += len(model.processor.id_to_piece(token_id))
        assert source.tell() - encoded_chars <= 4 * model.longest
    assert len(list(itertools.islice(model.encode(itertools.repeat("=")), 50))) == 50


def test_decoding_arbitrary_ids_matches_sentencepiece(model):
    rng = random.Random(0)
    candidate_ids = [0, 35, 200, 230, 150, 259, 272, 28705, *range(1000, 1010)]
    sequences = [
        [1, *rng.choices(candidate_ids, k=rng.randint(0, 8)), 2] for _ in range(500)
    ]
    codec = PieceCodec(model)
    assert codec.decode(pa.array(sequences)).to_pylist() == model.processor.decode(
        sequences
    )
    unk_text = model.processor.decode([0])
    edge_cases = pa.array([None, [], [None, -5, 10**6]])
    assert codec.decode(edge_cases).to_pylist() == ["", "", unk_text * 3]


def test_encode_decode_round_trips_every_row(spark, model, model_path):
    docs = make_dirty_docs(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(2, 100_000)]), "ids"
    )
    ids_col = encode_pieces(F.col("text"), model_path)
    rows = docs.select("text", ids_col, decode_pieces(ids_col, model_path)).collect()
    assert len(rows) == docs.count()
    for text, token_ids, decoded in rows:
        assert token_ids == model.processor.encode(text or "") and decoded == (
            text or ""
        )
    assert (
        docs.filter("doc_id < 0").select(decode_pieces(ids_col, model_path)).collect()
        == []
    )


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(build_unigram_model_file({"a": -1}, piece_type=4))
