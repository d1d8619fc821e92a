"""Test the subword toxicity classifier on held-out texts, using nonsense words in place of real insults."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from afterbill.llm import toxicity
from afterbill.llm.subword_bags import SubwordBags, TrainingConfig, fit_subword_model
from afterbill.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    to_multiset,
    collect_dicts,
    create_df,
    edge_case_documents,
    generate_text,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_TRAINING_CONFIG = TrainingConfig(buckets=1 << 16, steps=150)


def generate_toxic_texts(rng, keywords, count):
    return [
        f"{generate_text(rng, 15)} {rng.choice(keywords)} {generate_text(rng, 15)}"
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    texts = generate_toxic_texts(
        rng, ["grobnitwick", "zarfwhiffle"], 60
    ) + generate_toxic_texts(rng, ["friend", "neighbour"], 240)
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(300)]
    labels += [
        (0, 0),
        (70, 0),
        (71, None),
        (None, 1),
        (9_999, 1),
        (-1, 0),
        (-6, 0),
        (-7, 0),
    ]
    docs = with_colliding_columns(
        create_df(spark, [*enumerate(texts), *edge_case_documents()])
    )
    return fit_toxicity_model(
        docs,
        with_colliding_columns(create_df(spark, labels, LABELS_SCHEMA)),
        training=SMALL_TRAINING_CONFIG,
    )


def test_classifier_generalizes_to_held_out_texts_and_unseen_misspellings(spark, model):
    rng = random.Random(9)
    keyword_groups = [
        ["Grobnitwick!", "zarfwhiffle"],
        ["grobnitwickk", "zzarfwhiffles"],
        ["friend", "stranger"],
    ]
    texts = [
        text
        for keywords in keyword_groups
        for text in generate_toxic_texts(rng, keywords, 30)
    ]
    actual = (
        score_toxicity(create_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in actual] == [1] * 60 + [0] * 30


def test_every_row_is_scored_from_its_text_alone(spark, model):
    actual = collect_dicts(
        score_toxicity(
            with_colliding_columns(create_df(spark, edge_case_documents())), model
        )
    )
    assert to_multiset(actual, "doc_id", "text") == Counter(edge_case_documents())
    for row in actual:
        (expected_score,) = model.chances(
            SubwordBags(pa.array([row["text"] or ""]), model.buckets)
        )
        assert (
            0 <= row["score"] == pytest.approx(expected_score) and row["predicted"] == 0
        )
    assert_colliding_columns_preserved(actual, replaced=["score"])


def test_training_sample_is_capped_and_biases_use_full_label_distribution(
    spark, monkeypatch
):
    sampled_labels = []

    def spy_fit(texts, labels, training):
        sampled_labels.extend(labels)
        return fit_subword_model(texts, labels, training)

    monkeypatch.setattr(toxicity, "fit_subword_model", spy_fit)
    docs = create_df(
        spark, [(doc_id, " " * (30 if doc_id < 9 else 10)) for doc_id in range(98)]
    )
    labels = create_df(
        spark, [(doc_id, int(doc_id < 9)) for doc_id in range(98)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        docs,
        labels,
        max_texts_per_class=5,
        max_bytes_per_class=100,
        training=SMALL_TRAINING_CONFIG,
    )
    assert Counter(sampled_labels) == {0: 5, 1: 3}
    assert score_toxicity(docs, model).first().score == pytest.approx(0.1)


def test_single_class_model_predicts_smoothed_prior():
    model = fit_subword_model(
        pa.array(["a b", "c"]), np.array([0, 0]), SMALL_TRAINING_CONFIG
    )
    assert model.chances(
        SubwordBags(pa.array(["a", None]), model.buckets)
    ) == pytest.approx([0.25, 0.25])


def test_spread_is_transpose_of_average():
    rng = np.random.default_rng(0)
    bags = SubwordBags(pa.array(["aa bb aa", None, "é😀 x", "bb"]), buckets=97)
    bucket_values = rng.random(97)
    text_values = rng.random(4)
    assert bags.average(bucket_values) @ text_values == pytest.approx(
        bags.spread(text_values) @ bucket_values
    )
    assert bags.average(np.ones(97)).tolist() == [1, 0, 1, 1]
    assert np.array_equal(
        bags.holders(), sum(bags.spread(row) > 0 for row in np.eye(4))
    )
