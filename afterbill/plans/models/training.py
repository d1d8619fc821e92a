"""Shared helpers for persisting trained models and reporting their evaluation metrics."""

import json
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from afterbill.storage.journal import Journal
from afterbill.storage.scratch import materialize

# Floating-point sums across partitions vary slightly between runs, so scores are rounded to remove the noise.
SCORE_DIGITS = 6

QualityMetrics = dict[str, float | None]


def publish_model(
    spark: SparkSession,
    output_dir: str | None,
    model: PipelineModel,
    predict: Callable[[PipelineModel], DataFrame],
    evaluate: Callable[[DataFrame], QualityMetrics],
) -> DataFrame:
    """Publish a pipeline as ``model``, record its metrics in the journal and return its held-out predictions.

    Predictions use the reloaded model, so the metrics, which are also printed, describe what downstream jobs load.
    Reloading also drops the training summary, which references the session and cannot be serialized for tasks.
    """
    with Journal(spark, output_dir).new_version() as version:
        model.save(version.add("model"))
        predictions = materialize(predict(PipelineModel.load(version.path("model"))))
        metrics = evaluate(predictions)
        version.notes["quality"] = metrics
    print(f"Model quality: {json.dumps(metrics)}")
    return predictions


def load_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the latest model published to ``output_dir``."""
    return PipelineModel.load(Journal(spark, output_dir).current("model"))


def load_model_metrics(spark: SparkSession, output_dir: str) -> QualityMetrics:
    """Load the held-out metrics of the latest model in ``output_dir``."""
    return Journal(spark, output_dir).newest("model").notes["quality"]
