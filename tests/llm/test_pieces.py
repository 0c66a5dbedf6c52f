import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kerbtime.llm import pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text

MODEL = pieces.read_model()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)
ENCODER = pieces.Encoder(MODEL, 1)
DECODER = pieces.Decoder(MODEL, 1)


def test_bpe_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert pieces.apply_bpe_merges("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert pieces.apply_bpe_merges("aaaaa", {"aa": 1}) == ["aa", "aa", "a"]
    assert pieces.apply_bpe_merges("abcd", {"bc": 1, "ab": 2, "bcd": 3, "abc": 4}) == [
        "a",
        "bcd",
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text() | st.text("ether in▁\n\r;é"))
def test_encoder_matches_sentencepiece(text):
    assert ENCODER(pa.array([text])).to_pylist() == [REFERENCE_TOKENIZER.encode(text)]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)))
def test_decoder_matches_sentencepiece(ids):
    assert DECODER(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids)
    ]


def test_out_of_vocabulary_ids_decode_as_unknown():
    decoded = DECODER(pa.array([None, [None, -1, 32_000]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == ["", " ⁇ " * 3]


def test_round_trips_edge_case_long_and_duplicate_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        "ab" * 100_000,
        generate_text(2),
        generate_text(2),
    ]
    encoded_df = documents(spark, texts).withColumn("ids", pieces.encode_pieces("text"))
    decoded_df = encoded_df.withColumn("decoded", pieces.decode_pieces("ids"))
    assert column(decoded_df, "ids") == REFERENCE_TOKENIZER.encode(
        [text or "" for text in texts]
    )
    assert column(decoded_df, "decoded") == [
        (text or "").replace("▁", " ") for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(ENCODER.cache, "limit", 500)
    for seed in range(3):
        assert ENCODER(pa.array([generate_text(seed)])).to_pylist() == [
            REFERENCE_TOKENIZER.encode(generate_text(seed))
        ]


def test_sentencepiece_mismatch_fails_batch():
    encoder = pieces.Encoder(MODEL, 1_000)
    del encoder.costs[" the"]
    with pytest.raises(RuntimeError, match="merges"):
        encoder(pa.array(["first", "the second"]))


def test_rejects_model_with_normalisation():
    proto = pieces.Vocabulary(MODEL).proto
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalise"):
        pieces.Vocabulary(proto.SerializeToString())
