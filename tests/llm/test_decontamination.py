"""Tests for suffix automaton decontamination against a brute-force n-gram search."""

import math
import random
import re
from collections import Counter

import pytest

from afterbill.llm import decontamination
from afterbill.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    collect_dicts,
    create_df,
    edge_case_documents,
    get_physical_plan,
    with_colliding_columns,
    tokenize_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def build_reference_matcher(items, window, coverage):
    """Build a brute-force matcher that returns a text's matched words and the matching benchmark item ids."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text, WORD_PATTERN)
        ngram_size = min(window, math.ceil(coverage * len(words)))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add("" if item_id is None else str(item_id))

    def find_matches(text):
        words = tokenize_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids
        return [words[position] for position in sorted(matched_positions)], sorted(
            matched_ids
        )

    return find_matches


@pytest.mark.parametrize(
    ("window", "coverage", "shard_bytes"),
    [(10, 1.0, 1 << 20), (6, 0.75, 200), (4, 1.0, 1 << 20)],
)
def test_find_contamination_matches_brute_force_search(
    spark, monkeypatch, window, coverage, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(window)

    def random_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é", "4"]) + rng.choice([" ", ", ", "\n_"])
            for _ in range(num_words)
        )

    items = [
        (item_id, random_text(rng.choice([4, 5, 7, 9, 10, 11, 30])))
        for item_id in range(25)
    ]
    items += [
        items[0],
        (0, random_text(12)),
        (None, random_text(10)),
        (30, None),
        (31, "?!"),
        (32, "ONE"),
        (33, "a " * 300),
    ]
    texts = [
        random_text(rng.randrange(30))
        + (rng.choice(items)[1] or "")
        + " "
        + random_text(9)
        for _ in range(150)
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    docs = with_colliding_columns(create_df(spark, rows))
    benchmark = with_colliding_columns(create_df(spark, items, ITEMS_SCHEMA))
    result_rows = collect_dicts(find_contamination(docs, benchmark, window, coverage))
    find_matches = build_reference_matcher(items, window, coverage)

    assert to_multiset(result_rows, "doc_id", "text") == Counter(rows)
    for row in result_rows:
        matched_words, item_ids = find_matches(row["text"])
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(tokenize_words(row["text"], WORD_PATTERN)),
            len(matched_words),
            item_ids,
        )
        span_texts = [
            row["text"].encode()[span["start"] : span["stop"]].decode()
            for span in row["spans"]
        ]
        assert tokenize_words(" ".join(span_texts), WORD_PATTERN) == matched_words
        assert (row["clean_text"] is None) == (not matched_words)
        assert find_matches(row["clean_text"]) == ([], [])
    assert_colliding_columns_preserved(
        result_rows, replaced=["n_words", "n_hit", "spans"]
    )


def test_removes_passages_iteratively_and_drops_mostly_contaminated_documents(spark):
    filler = "and so on " * 4
    texts = [
        f"Red, green; BLUE! {filler}",
        f"red green (red green blue) blue {filler}",
        "red green blue too",
        "so red green",
        "blue then",
        None,
    ]
    docs = with_colliding_columns(create_df(spark, enumerate(texts)))
    result_rows = collect_dicts(
        decontaminate(docs, create_df(spark, [(1, "red green blue")], ITEMS_SCHEMA))
    )
    expected = {
        0: f"! {filler}",
        1: f" {filler}",
        3: "so red green",
        4: "blue then",
        5: None,
    }
    assert {row["doc_id"]: row["text"] for row in result_rows} == expected
    assert_colliding_columns_preserved(result_rows)


@pytest.mark.parametrize("items", [[], [(1, "..."), (None, None)]])
def test_benchmark_without_words_is_noop_and_does_not_shuffle(spark, items):
    result_df = decontaminate(
        create_df(spark, edge_case_documents()), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert to_multiset(collect_dicts(result_df), "doc_id", "text") == Counter(
        edge_case_documents()
    )
    assert not re.search("Exchange", get_physical_plan(result_df))
