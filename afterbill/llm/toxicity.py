"""Toxicity scoring with subword embeddings, where a misspelled word shares most vectors with its correct spelling."""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.llm.frames import (
    extend_schema,
    with_doc_key,
    map_texts,
    restore_columns,
    write_and_reload,
)
from afterbill.llm.subword_bags import (
    SubwordBags,
    SubwordModel,
    TrainingConfig,
    fit_subword_model,
)
from afterbill.llm.words import iter_chunks


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_class: int = 5_000,
    max_bytes_per_class: int = 16 << 20,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a toxicity classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The model is fitted on the driver, using a sample selected by ID hash. Each class contributes at most
    ``max_texts_per_class`` untruncated texts, totalling at most ``max_bytes_per_class``. The biases are then
    adjusted to the class priors of the full labelled set. An ID with both labels counts as toxic, and an ID
    with several texts uses ``max(text)``. Null IDs and labels are ignored. With fewer than two classes,
    every text is scored as the toxic class prior with add-one smoothing.
    """
    doc_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS label")
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_exprs(label="max(label)"))
    )
    texts = with_doc_key(docs).selectExpr("doc_id", "coalesce(text, '') AS text")
    doc_labels = write_and_reload(
        doc_labels.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_dfs = [doc_labels.where(f"label = {label}") for label in (0, 1)]
    class_samples = [
        df.orderBy(F.xxhash64("doc_id")).limit(max_texts_per_class) for df in class_dfs
    ]
    sample = texts.join(F.broadcast(class_samples[0].union(class_samples[1])), "doc_id")
    sample = write_and_reload(
        sample.groupBy("doc_id", "label").agg(*named_exprs(text="max(text)"))
    )

    text_sizes = sample.selectExpr(
        "xxhash64(doc_id) AS draw", "doc_id", "label", "octet_length(text) AS size"
    ).collect()
    selected_ids = docs.sparkSession.createDataFrame(
        _take_within_byte_limit(sorted(text_sizes), max_bytes_per_class)
    )
    examples = (
        sample.join(F.broadcast(selected_ids), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    train_labels = examples["label"].to_numpy()
    model = fit_subword_model(examples["text"].combine_chunks(), train_labels, training)
    prior_correction = [
        math.log((df.count() + 1) / (np.sum(train_labels == label) + 1))
        for label, df in enumerate(class_dfs)
    ]
    return replace(model, biases=model.biases + prior_correction)


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    Scores depend only on the text, not on IDs or duplicates. Null texts and texts with no words are scored
    from the biases alone, and long texts are not truncated. Other columns pass through unless their names
    collide with an output column. Empty input produces empty output.
    """
    keyed_docs = with_doc_key(docs)
    scored = map_texts(
        keyed_docs,
        partial(_score_batches, model),
        extend_schema(keyed_docs, "score double"),
    )
    return restore_columns(
        scored.selectExpr("*", "int(score >= 0.5) AS predicted"),
        docs,
        ["score", "predicted"],
    )


def _take_within_byte_limit(sample: list[Row], max_bytes: int) -> pa.Table:
    """Greedily select texts, in order, that fit their class's byte budget and return their IDs."""
    remaining_bytes = [max_bytes, max_bytes]
    selected_ids = []
    for row in sample:
        if row.size <= remaining_bytes[row.label]:
            remaining_bytes[row.label] -= row.size
            selected_ids.append(row.doc_id)
    return pa.table({"doc_id": pa.array(selected_ids, pa.int64())})


def _score_batches(
    model: SubwordModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        yield chunk.append_column(
            "score", pa.array(model.chances(SubwordBags(chunk["text"], model.buckets)))
        )
