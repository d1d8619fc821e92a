"""Prune the static tables to the rows that a micro-batch needs, using predicate pushdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbill.functions.text import term_key
from afterbill.operators.joins import prefilter_by_key_hash
from afterbill.operators.pruning import build_range_predicate
from afterbill.sources.tables import Tables
from afterbill.storage.scratch import materialize

# Both key components can contain underscores, so the suffix after any underscore is a candidate person id.
_PERSON_ID_CANDIDATES_EXPR = "transform(sequence(1, size(split(key, '_')) - 1), pieces -> substring_index(key, '_', -pieces))"


def filter_by_line_ids(tables: Tables, line_ids: DataFrame) -> Tables:
    """Prune the tables, keeping at least the term lines with these ids and their current payment decisions."""
    lines = tables["student_term_line_items"].where(
        build_range_predicate(line_ids)("id")
    )
    return _replace_term_lines(tables, prefilter_by_key_hash(lines, "id", line_ids))


def filter_by_member_keys(tables: Tables, keys: DataFrame) -> Tables:
    """Prune the tables, keeping at least the lines for these member keys."""
    return _filter_by_keys(tables, keys, "member_uuid", "member_uuid")


def filter_by_overrides(tables: Tables, overrides: DataFrame) -> Tables:
    """Prune the tables to these overrides, keeping at least the lines, commits and allow-list entries for their keys."""
    keys = overrides.select(term_key("student_external_id").alias("key"))
    tables = _filter_by_keys(tables, keys, "partner_student_id", "student_external_id")
    tables = _replace_term_lines(tables, tables["student_term_line_items"])
    line_predicate = build_range_predicate(
        tables["student_term_line_items"].select("id")
    )
    return tables.replacing(
        tuition_eligibility_overrides=overrides,
        line_item_states=tables["line_item_states"].where(
            line_predicate("student_term_line_item_id")
        ),
        permitted_keys=tables["permitted_keys"].where(
            build_range_predicate(keys)("permitted_key")
        ),
    )


def _filter_by_keys(
    tables: Tables, keys: DataFrame, person_col: str, invoice_person_col: str
) -> Tables:
    person_predicate = build_range_predicate(
        keys.dropna().selectExpr(f"explode({_PERSON_ID_CANDIDATES_EXPR})")
    )
    condition = person_predicate(person_col)
    students = tables["student_line_items"]
    charges = tables["term_line_items"]
    if keys.where("key IS NULL").isEmpty():
        students = students.where(person_predicate(invoice_person_col))
        charges = charges.where(
            build_range_predicate(students.select("id"))("student_line_item_id")
        )
    else:
        # A null key matches every line with a null key component. For invoice lines, the null can be in either table.
        condition |= F.expr(f"term_code IS NULL OR {person_col} IS NULL")
    return tables.replacing(
        student_term_line_items=prefilter_by_key_hash(
            tables["student_term_line_items"].where(condition),
            term_key(person_col),
            keys,
        ),
        student_line_items=students,
        term_line_items=charges,
        legacy_line_items=tables["legacy_line_items"].where(condition),
    )


def _replace_term_lines(tables: Tables, lines: DataFrame) -> Tables:
    lines = materialize(lines)
    decision_predicate = build_range_predicate(
        lines.select("current_payment_decision_id")
    )
    return tables.replacing(
        student_term_line_items=lines,
        payment_decisions=tables["payment_decisions"].where(decision_predicate("id")),
    )
