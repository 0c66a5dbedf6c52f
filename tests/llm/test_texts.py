import numpy as np
import pyarrow as pa
import pytest

from kerbtime.llm.pieces import Encoder, read_model
from kerbtime.llm.string_kernel import LandmarkKernel
from kerbtime.llm.texts import WordCache
from kerbtime.llm.toxicity import ToxicityModel
from tests.llm.corpus import generate_text
from tests.llm.test_pieces import REFERENCE_TOKENIZER


def test_cache_computes_each_word_once():
    cache, calls = WordCache(), []

    def compute_lengths(words: list[str]) -> list[int]:
        calls.append(words)
        return list(map(len, words))

    for words in (["a", "bb"], ["bb", "ccc"], ["a"], []):
        cached = cache.covering(words, compute_lengths)
    assert calls == [["a", "bb"], ["ccc"]] and cached == {"a": 1, "bb": 2, "ccc": 3}


def test_cache_stays_bounded_for_paragraphs_without_spaces():
    encoder = Encoder(read_model(), check_every=16)
    encoder.cache = WordCache(limit=100_000)
    paragraphs = [f"{n}番" + "日本語のテキスト" * 250 for n in range(60)]
    for text in [generate_text(1), *paragraphs, generate_text(1)]:
        assert encoder(pa.array([text])).to_pylist() == REFERENCE_TOKENIZER.encode(
            [text]
        )
        assert sum(map(len, encoder.cache.values)) < 20_000
        assert f" {generate_text(1).split()[0].strip('.,')}" in encoder.cache.values


def test_full_cache_does_not_change_toxicity_margins():
    model = ToxicityModel(
        LandmarkKernel(["bake", "minopu"]), np.array([1.0, -0.5]), -0.25
    )
    small_cache = WordCache(limit=2_000)
    distinct_margins = set()
    for seed in range(5):
        texts = pa.array([generate_text(seed), "", generate_text(seed + 1, 7)])
        actual = model._margins(texts, small_cache).to_pylist()
        assert actual == pytest.approx(model._margins(texts, WordCache()).to_pylist())
        assert actual[1] == -0.25 and len(small_cache.values) < 140
        distinct_margins.add(actual[0])
    assert len(distinct_margins) == 5
