"""Fuzzy matching for student ids that were probably mistyped."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.text import ascii_upper
from afterbill.operators.edits import join_within_one_edit
from afterbill.plans.audit.lines import get_billed_lines
from afterbill.plans.audit.overrides import judged_overrides
from afterbill.session import run_concurrently
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.scratch import materialize


def _normalize_id(column: str, alias: str) -> Column:
    return ascii_upper(F.trim(column)).alias(alias)


def near_miss_student_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest committed lines for unmatched overrides whose student id is within an edit distance of one.

    Term codes and ids are compared after trimming spaces and normalizing ASCII case. All candidate
    matches are returned, with the line's original term code and student id.
    """
    tables = open_tables(spark, source)
    unmatched = (
        judged_overrides(tables)
        .where("status = 'unmatched' AND key IS NOT NULL")
        .select(
            "override_id",
            _normalize_id("term_code", "term"),
            _normalize_id("student_external_id", "typed"),
        )
    )
    billed = (
        get_billed_lines(tables)
        .select(*named_exprs(line_term_code="term_code", line_student_id="student_id"))
        .dropna()
        .distinct()
        .select(
            "*",
            _normalize_id("line_term_code", "term"),
            _normalize_id("line_student_id", "stored"),
        )
    )
    unmatched, billed = run_concurrently(
        spark, partial(materialize, unmatched), partial(materialize, billed)
    )
    candidates = join_within_one_edit(unmatched, billed, "term", "typed", "stored")
    return candidates.select(
        "override_id", "line_term_code", "line_student_id", "distance"
    )
