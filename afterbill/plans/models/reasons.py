"""Predict an override's reason from its comment."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.text import ascii_lower
from afterbill.functions.times import utc_midnight
from afterbill.plans.models.training import QualityMetrics, publish_model
from afterbill.sources.tables import Source, open_tables


def predict_reasons(model: PipelineModel, overrides: DataFrame) -> DataFrame:
    """Add ``predicted_reason`` to rows with a non-null ``comment``."""
    return model.transform(overrides).select(*overrides.columns, "predicted_reason")


def override_reason_classifier(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Train on labelled override comments from before the cutoff and predict a reason for all other comments.

    A missing or incorrect reason changes which lateness rule applies. The naive Bayes model uses bag-of-words
    features from the full comment. It is published with its held-out accuracy and that of a majority-class
    baseline.
    """
    normalized_reason = F.nullif(ascii_lower(F.trim("reason")), F.lit(""))
    commented_overrides = (
        open_tables(spark, source)["tuition_eligibility_overrides"]
        .where("comment != ''")
        .select(
            F.col("id").alias("override_id"),
            "comment",
            "created_at",
            normalized_reason.alias("stated_reason"),
        )
    )
    before_cutoff = (F.col("created_at") < utc_midnight(cutoff)).eqNullSafe(True)
    is_training_row = before_cutoff & F.expr("stated_reason IS NOT NULL")
    train_df = commented_overrides.where(is_training_row)
    label_indexer = StringIndexer(inputCol="stated_reason", outputCol="label").fit(
        train_df
    )
    if not label_indexer.labels:
        raise ValueError(
            f"no override with a comment and a reason was created before {cutoff}"
        )
    stages = [
        RegexTokenizer(
            inputCol="comment", outputCol="words", pattern=r"\p{L}+", gaps=False
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=2**15, binary=True
        ),
        NaiveBayes(smoothing=0.02),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_reason",
            labels=label_indexer.labels,
        ),
    ]
    fitted_model = Pipeline(stages=stages).fit(label_indexer.transform(train_df))

    def predict(model: PipelineModel) -> DataFrame:
        predictions = predict_reasons(
            model, commented_overrides.where(~is_training_row)
        )
        return predictions.select("override_id", "stated_reason", "predicted_reason")

    def evaluate(predictions: DataFrame) -> QualityMetrics:
        metrics = predictions.agg(
            F.expr("avg(int(stated_reason = predicted_reason)) AS accuracy"),
            F.avg(
                (F.col("stated_reason") == label_indexer.labels[0]).cast("int")
            ).alias("commonest_reason_accuracy"),
        )
        return metrics.first().asDict()

    return publish_model(spark, output_dir, fitted_model, predict, evaluate)
