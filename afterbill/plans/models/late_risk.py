"""Predict which term lines will receive a late override."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.payloads import with_payload_ids
from afterbill.functions.text import term_key
from afterbill.functions.times import utc_midnight
from afterbill.operators.joins import mark_matches
from afterbill.operators.pruning import filter_by_bitmap
from afterbill.plans.audit.overrides import late_overrides
from afterbill.plans.models.training import SCORE_DIGITS, QualityMetrics, publish_model
from afterbill.sources.tables import Source, Tables, open_tables
from afterbill.storage.scratch import materialize

FEATURES = [
    "current_state_name",
    "payment_reason",
    "school",
    "employer_uuid",
    "was_committed",
    "was_held",
    "was_reopened",
]

# L2 regularization strength, in rows. Shrinks schools and employers with little data towards the average.
_PRIOR_ROWS = 4


def build_line_features(tables: Tables) -> DataFrame:
    """Return ``line_id``, ``key``, ``created_at`` and ``FEATURES`` for each term line. No override data is used."""
    current_ids = tables["student_term_line_items"].select(
        "current_payment_decision_id"
    )
    decisions = with_payload_ids(
        filter_by_bitmap(tables["payment_decisions"], "id", current_ids)
    ).selectExpr("id AS current_payment_decision_id", "payment_reason", "employer_uuid")
    history = (
        tables["line_item_states"]
        .groupBy(*named_exprs(id="student_term_line_item_id"))
        .agg(
            *named_exprs(
                was_committed="any(name = 'Committed')",
                was_held="any(name = 'On Hold')",
                was_reopened="any(name = 'Reopened')",
            )
        )
    )
    return (
        tables["student_term_line_items"]
        .join(decisions, "current_payment_decision_id", "left")
        .join(history, "id", "left")
        .withColumns(
            {
                "key": term_key("partner_student_id"),
                "school": F.expr("string(academic_partner_id)"),
            }
        )
        .selectExpr("id AS line_id", "key", "created_at", *FEATURES)
    )


def score_late_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of a late override, to rows from ``build_line_features``."""
    risk = F.round(vector_to_array(F.col("probability"))[1], SCORE_DIGITS)
    return model.transform(features).select(*features.columns, risk.alias("risk"))


def late_override_risk_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Train a late override classifier on lines created before the cutoff and score lines created on or after it.

    The scores let reviewers check high-risk lines first. The logistic regression model is published
    with its ROC AUC on the held-out lines.
    """
    tables = open_tables(spark, source)
    lines = build_line_features(tables).where(
        "key IS NOT NULL AND created_at IS NOT NULL"
    )
    lines = materialize(
        mark_matches(lines, late_overrides(tables).select("key"), "got_late").drop(
            "key"
        )
    )
    before_cutoff = F.col("created_at") < utc_midnight(cutoff)

    train_df = lines.where(before_cutoff)
    train_count = train_df.count()
    # Add one row with null features per class so the model can be fitted before any late override is observed.
    train_df = train_df.unionByName(
        spark.sql("SELECT explode(array(false, true)) AS got_late"),
        allowMissingColumns=True,
    )
    # Aggregate identical examples into one weighted row so each optimizer iteration scans fewer rows.
    examples = train_df.groupBy(*FEATURES, *named_exprs(label="double(got_late)")).agg(
        *named_exprs(lines="count(1)")
    )
    classifier = LogisticRegression(
        weightCol="lines",
        regParam=_PRIOR_ROWS / (train_count + 2),
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=2**13)
    fitted_model = Pipeline(stages=[hasher, classifier]).fit(examples)

    def predict(model: PipelineModel) -> DataFrame:
        return score_late_risk(model, lines.where(~before_cutoff)).select(
            "line_id", "got_late", "risk"
        )

    def evaluate(predictions: DataFrame) -> QualityMetrics:
        labelled = predictions.selectExpr("risk", "double(got_late) AS label")
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        return {"training_lines": train_count, "area_under_roc": auc}

    return publish_model(spark, output_dir, fitted_model, predict, evaluate)
