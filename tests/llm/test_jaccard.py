"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from afterbill.llm import incidence, jaccard
from afterbill.llm.incidence import Block, label_components, count_overlaps
from afterbill.llm.jaccard import drop_near_duplicates, jaccard_classes
from afterbill.llm.words import lengths_to_offsets
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    collect_dicts,
    create_df,
    edge_case_documents,
    generate_text,
    with_colliding_columns,
    tokenize_words,
)


def brute_force_components(rows, width, threshold):
    """Yield each row's shingle count, connected component (as row indices) and neighbor count."""
    shingle_sets = []
    for words in (tokenize_words(text) for _, text in rows):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    min_similarity = Fraction(str(threshold))
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j
            and (n := len(a & b))
            and n >= min_similarity * (len(a) + len(b) - n)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for i, shingles in enumerate(shingle_sets):
        component = [i]
        for node in component:
            component += set(neighbors[node]) - set(component)
        yield len(shingles), frozenset(component), len(neighbors[i])


def min_reachable_id(rows, component):
    return min(
        (rows[node][0] for node in component if rows[node][0] is not None), default=None
    )


@pytest.fixture(scope="module")
def rows():
    """Documents with successive edits, a near-duplicate cluster, borderline similarities and a shared passage."""
    rng = random.Random(1)

    def apply_random_edit(text):
        words = text.split()
        words[rng.randrange(len(words))] = generate_text(rng, rng.randrange(3))
        return " ".join(words)

    texts = []
    for length in (6, 25, 70, 150):
        texts.append(generate_text(rng, length))
        texts.extend(apply_random_edit(texts[-1]) for _ in range(20))
    base = generate_text(rng, 90)
    passage = generate_text(rng, 40)
    numbered_words = [f"w{i}" for i in range(56)]
    texts += [apply_random_edit(base) for _ in range(60)] + [
        base,
        base.replace(" ", "\n"),
        base.replace("k", "K"),
    ] * 3
    texts += [f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(50)]
    texts += [
        " ".join(numbered_words[:length])
        for length in (1, 2, 2, 3, 4, 8, 9, 11, 12, 20, 22, 44, 47, 52, 55)
    ]
    return [*zip(rng.sample(range(10_000), len(texts)), texts), *edge_case_documents()]


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(3, 0.9, 1024), (5, 0.8, 8), (1, 0.5, 16)]
)
def test_components_and_link_counts_match_brute_force(
    spark, rows, width, threshold, block_rows
):
    actual = collect_dicts(
        jaccard_classes(
            with_colliding_columns(create_df(spark, rows)), width, threshold, block_rows
        )
    )
    expected = [
        (*row, n_shingles, min_reachable_id(rows, component), n_links)
        for row, (n_shingles, component, n_links) in zip(
            rows, brute_force_components(rows, width, threshold)
        )
    ]
    assert to_multiset(
        actual, "doc_id", "text", "n_shingles", "component_id", "n_links"
    ) == Counter(expected)
    assert_colliding_columns_preserved(actual, replaced=["component_id"])


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (2, 0.7)])
def test_components_match_brute_force_without_link_counting(
    spark, rows, width, threshold
):
    actual = collect_dicts(
        jaccard_classes(
            create_df(spark, rows), width, threshold, block_rows=3, count_links=False
        )
    )
    components = [
        component for _, component, _ in brute_force_components(rows, width, threshold)
    ]
    expected = [
        (*row, min_reachable_id(rows, component))
        for row, component in zip(rows, components)
    ]
    assert to_multiset(actual, "doc_id", "text", "component_id") == Counter(expected)


def test_deduplicating_large_cluster_needs_few_multiplications_per_row(
    spark, monkeypatch
):
    original_multiply = jaccard._multiply
    rows_multiplied = spark.sparkContext.accumulator(0)

    def spy_multiply(pair, similarity):
        rows_multiplied.add(pair.num_rows)
        return original_multiply(pair, similarity)

    monkeypatch.setattr(jaccard, "_multiply", spy_multiply)
    template = generate_text(random.Random(2), 80)
    docs = create_df(
        spark, [(doc_id, f"{template} number {doc_id}") for doc_id in range(3_000)]
    )
    assert [
        row.doc_id for row in drop_near_duplicates(docs, block_rows=30).collect()
    ] == [0]
    assert 3_000 <= rows_multiplied.value < 3 * 3_000


def test_deduplication_keeps_one_row_per_component(spark, rows):
    deduplicated = collect_dicts(
        drop_near_duplicates(with_colliding_columns(create_df(spark, rows)))
    )
    components = {component for _, component, _ in brute_force_components(rows, 5, 0.8)}
    assert to_multiset(deduplicated, "doc_id") == Counter(
        (min_reachable_id(rows, component),) for component in components
    )
    assert to_multiset(deduplicated, "doc_id", "text") <= Counter(rows)
    assert_colliding_columns_preserved(deduplicated)


def test_exact_duplicates_and_shared_passage_skip_matrix_multiplication(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("a product was worked out")

    monkeypatch.setattr(jaccard, "_multiply", fail_if_called)
    rng = random.Random(2)
    passage = generate_text(rng, 200)
    texts = [f"{passage} {generate_text(rng, 300)}" for _ in range(40)] * 5
    actual = collect_dicts(jaccard_classes(create_df(spark, enumerate(texts))))
    assert to_multiset(actual, "component_id", "n_links") == {
        (component_id, 4): 5 for component_id in range(40)
    }


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_classes(create_df(spark, []), threshold=0)


def test_overlap_counts_match_matrix_product_across_dense_and_sparse_panels(
    monkeypatch,
):
    monkeypatch.setattr(incidence, "_CELLS_AT_ONCE", 200)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 300)) < np.geomspace(0.005, 1, 300) for n_rows in (70, 90)
    )
    blocks = [
        Block(np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1)))
        for matrix in (left, right)
    ]
    assert np.array_equal(
        count_overlaps(*blocks), left.astype(int) @ right.T.astype(int)
    )


def test_label_components_assigns_min_node_to_shuffled_chain():
    chain = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert label_components(chain[:-1], chain[1:], 501).tolist() == [0, *[1] * 499, 500]
