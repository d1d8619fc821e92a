"""Predict the delay between a term line's creation and its first commit."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, TargetEncoder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.times import days_between, utc_midnight
from afterbill.plans.history.survival import with_first_commit
from afterbill.plans.models.training import SCORE_DIGITS, QualityMetrics, publish_model
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.scratch import materialize

# Smoothing weight of the global mean, in lines. Stabilizes estimates for schools with few lines.
_PRIOR_LINES = 1.0


def predict_commit_delay(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to rows with an ``academic_partner_id``, which may be null or unseen."""
    predicted_days = F.expr(
        f"round(expm1(typical_log_days), {SCORE_DIGITS}) AS predicted_days"
    )
    return model.transform(lines).select(*lines.columns, predicted_days)


def commit_delay_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Train on lines committed before the cutoff and predict the commit delay of lines created on or after it.

    The delay is the time staff have to log an override. Delays are school-specific and long-tailed, so the
    model uses each school's mean log delay, shrunk towards the global mean. It is published with its
    held-out mean absolute error and that of a baseline that always predicts the global median.
    """
    tables = open_tables(spark, source)
    lines = with_first_commit(
        tables["student_term_line_items"], tables["line_item_states"]
    )
    actual_days = days_between("created_at", "first_commit").alias("actual_days")
    lines = materialize(
        lines.select(
            "line_id", "academic_partner_id", "created_at", "first_commit", actual_days
        )
    )
    train_df = lines.where(F.col("first_commit") < utc_midnight(cutoff)).selectExpr(
        "*", "log1p(actual_days) AS label"
    )
    train_stats = train_df.agg(
        *named_exprs(lines="count(1)", median="percentile_approx(actual_days, 0.5)")
    ).first()
    if not train_stats.lines:
        raise ValueError(f"no line was committed before {cutoff}")
    stages = [
        StringIndexer(
            inputCol="academic_partner_id", outputCol="school", handleInvalid="keep"
        ),
        TargetEncoder(
            inputCol="school",
            outputCol="typical_log_days",
            targetType="continuous",
            smoothing=_PRIOR_LINES,
            handleInvalid="keep",
        ),
    ]
    fitted_model = Pipeline(stages=stages).fit(train_df)

    def predict(model: PipelineModel) -> DataFrame:
        predictions = predict_commit_delay(
            model, lines.where(F.col("created_at") >= utc_midnight(cutoff))
        )
        return predictions.select("line_id", "actual_days", "predicted_days")

    def evaluate(predictions: DataFrame) -> QualityMetrics:
        metrics = predictions.agg(
            F.expr("avg(abs(actual_days - predicted_days)) AS mean_absolute_error"),
            F.avg(F.abs(F.col("actual_days") - train_stats.median)).alias(
                "median_guess_error"
            ),
        )
        return {"training_lines": train_stats.lines} | metrics.first().asDict()

    return publish_model(spark, output_dir, fitted_model, predict, evaluate)
