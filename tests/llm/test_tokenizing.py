"""Compare token IDs and token counts with the sentencepiece library."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from feedhouse.llm import piece_encoding, piece_model, queries
from feedhouse.llm.piece_model import (
    PieceModel,
    TokenizerMismatchError,
    load_model,
    read_model,
)
from feedhouse.llm.token_counts import count_tokens
from tests.llm.samples import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, documents
from tests.samples import make_dataframe

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "    ", "▁", "\r", "\n", ");", "the", "ing", "aa", "=", "é"]
)
# The range covers control, byte and multi-space tokens; the list is BOS, the bytes of "é" and a space.
EDGE_CASE_TOKEN_IDS = st.integers(0, 300) | st.sampled_from([1, 198, 172, 28705])


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_model())


@pytest.fixture(scope="module")
def model():
    return load_model(read_model())


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator()
    return [
        *EDGE_CASE_TEXTS,
        "the end " * 50,
        generator.words(20_000),
        generator.words(8000).replace(" ", ""),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1
    )
)
def test_encode_and_decode_match_sentencepiece(model, library, batch):
    encoded = model.encode(pa.array(batch))
    assert encoded.to_pylist() == library.encode(batch)
    assert model.decode(encoded).to_pylist() == [
        library.decode(ids) or "" for ids in encoded.to_pylist()
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.lists(EDGE_CASE_TOKEN_IDS, min_size=1), min_size=1))
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == library.decode(id_lists)


def test_raises_on_sentencepiece_mismatch(monkeypatch):
    monkeypatch.setattr(PieceModel, "merge", lambda *_: [0])
    with pytest.raises(TokenizerMismatchError):
        PieceModel(read_model()).encode(pa.array(["text"]))


def test_pre_token_cache_is_bounded(monkeypatch, library):
    monkeypatch.setattr(piece_model, "_REMEMBERED", 100)
    small_cache_model = PieceModel(read_model())
    text = TextGenerator().words(500)
    for _ in range(2):
        assert small_cache_model.encode(pa.array([text])).to_pylist() == [
            library.encode(text)
        ]
        assert len(small_cache_model._remembered) <= 100


def test_rejects_non_bpe_models():
    unigram = ModelProto.FromString(read_model())
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    with pytest.raises(ValueError, match="BPE"):
        PieceModel(unigram.SerializeToString())


def test_encodes_and_decodes_documents(spark, library, texts):
    result = piece_encoding.decode(piece_encoding.encode(documents(spark, texts)))
    null_filled_texts = [text or "" for text in texts]
    assert collect_by_id(result, "token_ids", "decoded") == [
        (library.encode(text), text.replace("▁", " ")) for text in null_filled_texts
    ]


def test_decode_ignores_null_ids(spark, library):
    rows = [(0, None), (1, []), (2, [None, *library.encode("text")])]
    docs_df = make_dataframe(spark, "doc_id long, token_ids array<long>", rows)
    assert collect_by_id(piece_encoding.decode(docs_df), "decoded") == ["", "", "text"]


@pytest.mark.parametrize("broadcast_rows", [0, 500, 10**6])
def test_token_counts_are_independent_of_broadcast_limit(
    spark, library, texts, broadcast_rows
):
    result = count_tokens(documents(spark, texts), broadcast_rows=broadcast_rows)
    assert collect_by_id(result, "n_bytes", "n_tokens") == [
        (len((text or "").encode()), len(library.encode(text or ""))) for text in texts
    ]


def test_token_count_and_round_trip_queries_match_sentencepiece(
    spark, library, data_dir
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    id_lists = library.encode(collect_by_id(queries.load(spark, data_dir), "text"))
    counts = collect_by_id(
        queries.token_counts(spark, data_dir), "n_tokens", "over_limit"
    )
    assert counts == [(len(ids), len(ids) > 4096) for ids in id_lists]
    round_trip_df = queries.sentencepiece_round_trip(spark, data_dir)
    assert collect_by_id(round_trip_df, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (len(ids), hash_text(",".join(map(str, ids))), hash_text(library.decode(ids)))
        for ids in id_lists
    ]
