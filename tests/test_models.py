"""Tests for models using holdout data, brute-force references and synthetic patterns."""

from collections import Counter, defaultdict
from statistics import mean, median

import pandas as pd
import pytest

from afterbill import Tables
from afterbill.definitions import load_sql_definitions
from afterbill.plans.models.commit_chance import commit_probability_by_state
from afterbill.plans.models.commit_delay import commit_delay_model, predict_commit_delay
from afterbill.plans.models.late_risk import (
    late_override_risk_model,
    build_line_features,
    score_late_risk,
)
from afterbill.plans.models.reasons import override_reason_classifier, predict_reasons
from afterbill.plans.models.staff_anomalies import staff_anomaly_scores
from afterbill.plans.models.topics import late_comment_topics
from afterbill.plans.models.training import load_model, load_model_metrics
from tests.builders import at, append_file, write_tables
from tests.compare import assert_same_rows, run_sql

SQL_DEFINITIONS = load_sql_definitions()

LATER_LINES_SQL = f"""
    SELECT id AS line_id, coalesce(term_code || '_' || partner_student_id IN
           (SELECT key FROM ({SQL_DEFINITIONS["override_verdicts"]}) WHERE status = 'late'), false) AS got_late
    FROM student_term_line_items
    WHERE term_code || partner_student_id IS NOT NULL AND created_at >= '2024-07-01'"""
OTHER_OVERRIDES_SQL = """
    SELECT id AS override_id, nullif(lower(trim(reason, ' ')), '') AS stated_reason
    FROM tuition_eligibility_overrides
    WHERE comment != '' AND (stated_reason IS NULL OR created_at IS NULL OR created_at >= '2024-01-01')"""
COMMIT_DELAYS_SQL = """(
    SELECT l.id AS line_id, l.created_at, min(s.set_on) AS first_commit,
           (epoch_us(first_commit) - epoch_us(l.created_at)) / 86400e6 AS actual_days
    FROM student_term_line_items l
    LEFT JOIN line_item_states s
      ON s.student_term_line_item_id = l.id AND s.name = 'Committed' AND s.set_on >= l.created_at
    GROUP BY l.id, l.created_at)"""


def test_late_risk_ranks_holdout_lines_and_is_reproducible(spark, sample_dir, tmp_path):
    scored_df = late_override_risk_model(spark, sample_dir, tmp_path)
    scored_pdf = pd.DataFrame(scored_df.collect(), columns=scored_df.columns)
    num_positives = scored_pdf.got_late.sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.got_late].mean() - (num_positives + 1) / 2
    ) / (len(scored_pdf) - num_positives)
    assert auc > 0.7
    assert load_model_metrics(spark, tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )
    rescored_df = score_late_risk(
        load_model(spark, tmp_path), build_line_features(Tables(spark, sample_dir))
    )
    risks = dict(zip(scored_pdf.line_id, scored_pdf.risk))
    assert (
        risks.items() <= dict(rescored_df.select("line_id", "risk").collect()).items()
    )
    rerun_df = late_override_risk_model(spark, sample_dir).select("line_id", "risk")
    assert dict(rerun_df.collect()) == pytest.approx(risks, abs=2e-6)


def test_reason_classifier_outperforms_majority_class_baseline(
    spark, sample_dir, tmp_path
):
    rows = [
        row
        for row in override_reason_classifier(spark, sample_dir, tmp_path).collect()
        if row.stated_reason
    ]
    accuracy = mean(row.stated_reason == row.predicted_reason for row in rows)
    assert (
        accuracy
        > max(Counter(row.stated_reason for row in rows).values()) / len(rows) + 0.2
    )
    assert load_model_metrics(spark, tmp_path)["accuracy"] == pytest.approx(accuracy)
    # Synthetic comment.
    unseen_df = spark.createDataFrame(
        [("the appeal panel corrected the grade",)], "comment string"
    )
    assert (
        predict_reasons(load_model(spark, tmp_path), unseen_df).first().predicted_reason
        == "grade_appeal"
    )


def test_reasons_are_predicted_for_edge_case_overrides(spark, odd_dir):
    predictions_df = override_reason_classifier(spark, odd_dir).where(
        "predicted_reason IN ('mp3override', 'other')"
    )
    assert_same_rows(
        predictions_df.drop("predicted_reason"), run_sql(odd_dir, OTHER_OVERRIDES_SQL)
    )


def test_commit_delay_model_outperforms_median_baseline(spark, sample_dir, tmp_path):
    rows = commit_delay_model(spark, sample_dir, tmp_path).dropna().collect()
    training_data = run_sql(
        sample_dir,
        f"SELECT actual_days FROM {COMMIT_DELAYS_SQL} WHERE first_commit < '2024-07-01'",
    )
    baseline_days = median(training_data["actual_days"].to_pylist())
    mae = mean(abs(row.actual_days - row.predicted_days) for row in rows)
    assert mae < 0.8 * mean(abs(row.actual_days - baseline_days) for row in rows)
    assert load_model_metrics(spark, tmp_path)["mean_absolute_error"] == pytest.approx(
        mae
    )
    unseen_partners_df = spark.createDataFrame(
        [(None,), (-1,)], "academic_partner_id bigint"
    )
    for row in predict_commit_delay(
        load_model(spark, tmp_path), unseen_partners_df
    ).collect():
        assert baseline_days / 2 < row.predicted_days < baseline_days * 2


def test_commit_delays_are_predicted_for_edge_case_lines(spark, odd_dir):
    predictions_df = (
        commit_delay_model(spark, odd_dir)
        .where("predicted_days BETWEEN 0 AND 1000")
        .drop("predicted_days")
    )
    assert_same_rows(
        predictions_df,
        run_sql(
            odd_dir,
            f"SELECT line_id, actual_days FROM {COMMIT_DELAYS_SQL} WHERE created_at >= '2024-07-01'",
        ),
    )


@pytest.mark.parametrize("job", [override_reason_classifier, commit_delay_model])
def test_empty_training_set_raises_error(spark, empty_dir, job):
    with pytest.raises(ValueError, match="before 2024"):
        job(spark, empty_dir)


@pytest.mark.parametrize(
    "job",
    [
        late_override_risk_model,
        commit_probability_by_state,
        late_comment_topics,
        staff_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_commit_probabilities_match_markov_chain_iteration(
    spark, request, as_if_huge, tables
):
    source = request.getfixturevalue(tables)
    changes_sql = f"""
        SELECT l.academic_partner_id, s.line_id, s.state, s.next_state
        FROM ({SQL_DEFINITIONS["ordered_states"]}) s JOIN student_term_line_items l ON l.id = s.line_id
        WHERE l.academic_partner_id IS NOT NULL ORDER BY s.set_on, s.id"""
    transitions = defaultdict(Counter)
    absorbed_line_ids = set()
    for partner_id, line_id, state, next_state in (
        row.values() for row in run_sql(source, changes_sql).to_pylist()
    ):
        if state in ("Committed", "Cancelled"):
            absorbed_line_ids.add(line_id)
        if line_id not in absorbed_line_ids and next_state is not None:
            transitions[partner_id, state][next_state] += 1
    probabilities = {(partner_id, "Committed"): 1.0 for partner_id, _ in transitions}
    for _ in range(2000):
        for (partner_id, state), counts in transitions.items():
            probabilities[partner_id, state] = (
                sum(
                    n * probabilities.get((partner_id, target), 0)
                    for target, n in counts.items()
                )
                / counts.total()
            )
    actual = {
        row[:2]: row[2:] for row in commit_probability_by_state(spark, source).collect()
    }
    assert actual == {
        key: (counts.total(), pytest.approx(probabilities[key], abs=1e-12))
        for key, counts in transitions.items()
    }


def test_closed_cycle_has_zero_commit_probability(spark, tmp_path):
    paths = {
        1: ["A", "B", "A", "B"],
        2: ["C", "A"],
        3: ["C", "C", "Committed", "A", "Committed"],
    }
    source = write_tables(
        tmp_path,
        student_term_line_items=[
            dict(id=line_id, academic_partner_id=1) for line_id in paths
        ],
        line_item_states=[
            dict(
                id=10 * line_id + step,
                student_term_line_item_id=line_id,
                name=state,
                set_on=at(),
            )
            for line_id, path in paths.items()
            for step, state in enumerate(path)
        ],
    )
    assert sorted(commit_probability_by_state(spark, source).collect()) == [
        (1, "A", 2, 0),
        (1, "B", 1, 0),
        (1, "C", 3, 0.5),
    ]


def write_single_line_tables(output_dir, overrides):
    """Write tables with one line committed at the start of 2024, which all overrides reference by default."""
    defaults = dict(
        term_code="T",
        student_external_id="S",
        academic_partner_id=1,
        actor_id=0,
        updated_at=at(1),
    )
    return write_tables(
        output_dir,
        partners=[dict(id=1)],
        staff_users=[dict(id=staff_id) for staff_id in range(20)],
        legacy_line_items=[
            dict(term_code="T", partner_student_id="S", benefit_locked_on=at())
        ],
        tuition_eligibility_overrides=[
            defaults | override | {"id": index}
            for index, override in enumerate(overrides)
        ],
    )


def test_topics_group_comments_by_cause_not_greeting(spark, tmp_path):
    # Synthetic comments. One template puts the cause after many kilobytes of filler.
    causes = {
        "payroll export failed": "employment",
        "transcript arrived damaged": "grades",
        "roster upload stalled": "roster",
    }
    templates = [
        "Hello team, {}",
        "URGENT: {}. Kind regards",
        "{} https://cases.example.invalid/case/1",
        "the " * 9000 + "{}",
    ]
    overrides = [
        dict(comment=template.format(cause), reason=reason)
        for cause, reason in causes.items()
        for template in templates
    ] * 3
    overrides += [dict(comment=None), dict(comment=""), dict(comment="12345")]
    topics = late_comment_topics(
        spark, write_single_line_tables(tmp_path, overrides)
    ).collect()
    assert {row.entries for row in topics if row.topic is None} == {3}
    assert {
        frozenset(row.terms.split()[:3]): row.entries for row in topics if row.topic
    } == {frozenset(cause.split()): 12 for cause in causes}


def test_topics_ignore_override_greetings_and_merge_phrases_with_same_cause(
    spark, tmp_path
):
    # Synthetic comments and descriptions.
    phrases_by_reason = {
        "staffing": [
            "badge reader broke",
            "badge printer jammed",
            "printer ribbon ended",
        ],
        "grades": ["transcript arrived damaged"],
        "leave": ["sabbatical dates swapped"],
    }
    greetings = ["Howdy folks", "Cheers everyone"]
    overrides = [
        dict(comment=f"{greeting}, {phrase}", reason=reason)
        for reason, phrases in phrases_by_reason.items()
        for phrase in [*phrases * 3, ""]
        for greeting in greetings
    ]
    source = write_single_line_tables(tmp_path, overrides)
    flag = dict(academic_partner_id=1, created_at=at(1), description="Goodwill")
    append_file(
        source, "payor_control_flags", [flag | {"id": flag_id} for flag_id in range(60)]
    )
    actual = {
        row.topic: (row.overrides, row.flags)
        for row in late_comment_topics(spark, source).collect()
    }
    assert actual == {
        "printer": (18, 0),
        "transcript": (6, 0),
        "swapped": (6, 0),
        "goodwill": (0, 60),
        None: (6, 0),
    }


def test_only_injected_staff_anomalies_are_detected(spark, tmp_path):
    def make_overrides(actor_id, count=40, **generators):
        default_generators = {
            "student_external_id": lambda n: f"{actor_id}-{n}",
            "updated_at": lambda n: at(1, hours=n),
            "tuition_eligible": lambda n: n % 2 == 0,
        }
        return [
            {"actor_id": actor_id}
            | {
                name: generate(n)
                for name, generate in (default_generators | generators).items()
            }
            for n in range(count)
        ]

    overrides = [
        *make_overrides(0, updated_at=lambda n: at(1, seconds=n)),
        *make_overrides(1, tuition_eligible=lambda n: True),
        *make_overrides(2, student_external_id=lambda n: "same"),
        *make_overrides(
            3, student_external_id=lambda n: "S", tuition_eligible=lambda n: n < 20
        ),
        *make_overrides(4, count=700),
        *(
            override
            for actor_id in range(5, 20)
            for override in make_overrides(actor_id)
        ),
    ]
    scores = staff_anomaly_scores(
        spark, write_single_line_tables(tmp_path, overrides), lead_score=4
    ).collect()
    assert len(scores) == 20
    anomalies = {row.actor_id: row.main_signal for row in scores if row.is_lead}
    assert anomalies == {0: "burst", 1: "grant", 2: "reversal", 3: "late", 4: "volume"}
