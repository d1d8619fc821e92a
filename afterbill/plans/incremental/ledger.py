"""Track late overrides across audit runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.text import term_key
from afterbill.functions.times import utc_date
from afterbill.operators.joins import lookup_join
from afterbill.plans.audit.lines import get_line_commits, top_ranked_line
from afterbill.plans.audit.overrides import (
    get_audited_overrides,
    build_override_filter,
    build_student_key_facts,
)
from afterbill.plans.audit.rules import STANDARD_RULE
from afterbill.sources.tables import Source, Tables, open_tables
from afterbill.storage.journal import Journal
from afterbill.storage.scratch import materialize
from afterbill.storage.tables import KeyedTable

QUARTERLY_RUNS = (
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
    date(2025, 1, 1),
)

_SCHEMA = (
    "override_id bigint, key string, first_run date, last_run date, runs_late bigint, resolved_run date, "
    "case_status string"
)


def _find_late_overrides_by_run(tables: Tables, runs: Sequence[date]) -> DataFrame:
    """Return the overrides that are late as of each ``run``, reading the sources once for all runs."""
    run_dates = F.lit(list(runs))

    def get_runs_after(timestamp_col: str) -> Column:
        return F.filter(run_dates, lambda run_date: utc_date(timestamp_col) < run_date)

    # Keep at most one line per key and run: the latest of those that first become visible in that run.
    histories = (
        get_line_commits(tables, build_override_filter(tables))
        .groupBy(
            term_key("student_id").alias("key"),
            F.array_min(get_runs_after("commit_date")).alias("since"),
        )
        .agg(top_ranked_line().alias("line"))
        .groupBy("key")
        .agg(*named_exprs(history="collect_list(struct(since, line))"))
    )
    matched = (
        lookup_join(
            get_audited_overrides(tables),
            build_student_key_facts(tables, histories),
            ["key"],
            match_nulls=True,
        ).withColumn("run", F.explode(get_runs_after("updated_at")))
        # Wrap the as-of lookup in a generator so it is evaluated once per row, not once per reference in the rule.
        .selectExpr(
            "*",
            "explode(array(array_max(filter(history, seen -> seen.since <= run)).line)) AS line",
        )
    )
    return matched.where(STANDARD_RULE.status() == "late").select(
        "override_id", "key", "run"
    )


def _case_aggregations(run_date: date) -> list[Column]:
    run_date_sql = f"DATE '{run_date.isoformat()}'"
    return named_exprs(
        key="max_by(key, last_run)",
        first_run="min(first_run)",
        last_run="max(last_run)",
        runs_late="sum(runs_late)",
        resolved_run=f"if(max(last_run) < {run_date_sql}, {run_date_sql}, NULL)",
        case_status=f"""CASE WHEN max(last_run) < {run_date_sql} THEN 'resolved'
                             WHEN min(first_run) = {run_date_sql} THEN 'new'
                             ELSE 'open' END""",
    )


def late_case_ledger(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    runs: Sequence[date] = QUARTERLY_RUNS,
) -> DataFrame:
    """Run the audit as of each date, upsert the findings into the ``ledger`` table and return it.

    A run includes overrides and commits from before 00:00 UTC on its date. A case is 'new' in the run
    that first finds it, 'open' while later runs still find it, and 'resolved' once one does not; it can
    reopen. Completed runs are skipped, and a new run cannot predate a completed one.
    """
    journal = Journal(spark, output_dir)
    ledger = KeyedTable(journal, "ledger", _SCHEMA, ["override_id"])
    pending_runs = sorted(
        {run_date for run_date in runs if not journal.has(run_date.isoformat())}
    )
    if not pending_runs:
        return ledger.read()
    if (latest := journal.newest("ledger")) and pending_runs[0] < date.fromisoformat(
        latest.label
    ):
        raise ValueError(
            f"the ledger is already at {latest.label}, so the run of {pending_runs[0]} comes too late"
        )

    findings = materialize(
        _find_late_overrides_by_run(open_tables(spark, source), pending_runs)
    )
    for run_date in pending_runs:
        run_findings = findings.where(F.col("run") == run_date).selectExpr(
            "override_id",
            "key",
            "run AS first_run",
            "run AS last_run",
            "1L AS runs_late",
        )
        # Every run rewrites all unresolved cases, so the previous write contains all of them.
        unresolved = ledger.last_written().where("resolved_run IS NULL")
        affected_cases = ledger.read(
            unresolved.select("override_id").union(run_findings.select("override_id"))
        )
        cases = affected_cases.unionByName(
            run_findings, allowMissingColumns=True
        ).groupBy("override_id")
        with journal.new_version(run_date.isoformat()) as version:
            ledger.upsert(version, cases.agg(*_case_aggregations(run_date)))
    return ledger.read()
