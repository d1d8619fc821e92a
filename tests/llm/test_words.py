"""Test that batched word splitting and encoding match processing each text individually."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from afterbill.llm import tokens
from afterbill.llm.tokens import Encoder, tokenizer_path
from afterbill.llm.words import LETTER_OR_DIGIT, NOT_SPACE, iter_chunks, split_words
from tests.llm.corpus import tokenize_words

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,'!-_aBsΣİé́я中😀1",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.sampled_from([NOT_SPACE, LETTER_OR_DIGIT]))
def test_split_words_matches_regex_tokenization(texts, byte_pattern):
    words = split_words(pa.array(["cut off", *texts])[1:], byte_pattern)
    actual = [
        [word.decode() for word in words.spellings()[words.ids[start:stop]]]
        for start, stop in pairwise(words.offsets)
    ]
    assert actual == [
        tokenize_words(text, f"{byte_pattern.decode()}+") for text in texts
    ]


def test_chunks_are_bounded_and_keep_every_row():
    texts = ["aaaa", None, "bb", "c" * 50, "", "dddd", "eeee"]
    batch = pa.record_batch({"text": texts})
    actual = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([batch.slice(0, 0), batch], "text", size=6)
    ]
    assert actual == [["aaaa", None, "bb"], ["c" * 50], ["", "dddd"], ["eeee"]]


def assert_same_encoding(
    tokenizer: Tokenizer, encoder: Encoder, texts: list[str | None]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_fragment_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 20_000)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer_path(name), end_id=0)

    @HYPOTHESIS_SETTINGS
    @given(TEXTS_STRATEGY)
    def check_encoding(texts):
        assert_same_encoding(tokenizer, encoder, texts)

    check_encoding()


def test_prepend_normalizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(tokenizer_file := str(tmp_path / "marking.json"))
    assert_same_encoding(
        tokenizer,
        Encoder(tokenizer_file, end_id=0),
        ["one two, three", None, "one two, three"],
    )
