"""People on committed term lines and their employers."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.payloads import with_payload_ids
from afterbill.operators.joins import prefilter_by_key_hash
from afterbill.operators.pruning import filter_by_bitmap
from afterbill.sources.tables import Source, Tables, open_tables


def get_school_names(tables: Tables) -> DataFrame:
    """Return ``academic_partner_id`` and ``ap_name``. Ids are unique across partners, so no type filter is needed."""
    return tables["partners"].selectExpr("id AS academic_partner_id", "name AS ap_name")


def committed_people(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct people on committed term lines with their school and employer.

    The employer comes from the JSON payload of the line's current payment decision. Decisions are
    filtered to the current ones and their two ids extracted in the scan stage, so no payload is shuffled.
    Lines with an unknown decision, school or employer are excluded, and the state log is not read.
    """
    tables = open_tables(spark, source)
    lines = tables["student_term_line_items"].where("current_state_name = 'Committed'")
    current_decisions = filter_by_bitmap(
        tables["payment_decisions"], "id", lines.select("current_payment_decision_id")
    )
    payload_ids = with_payload_ids(current_decisions).selectExpr(
        "id AS current_payment_decision_id", "employee_id", "employer_uuid"
    )
    return (
        lines.join(payload_ids, "current_payment_decision_id")
        .join(get_school_names(tables), "academic_partner_id")
        .join(
            tables["partners"].selectExpr("uuid AS employer_uuid", "name AS ep_name"),
            "employer_uuid",
        )
        .selectExpr(
            "member_uuid",
            "partner_student_id AS student_id",
            "ap_name",
            "academic_partner_id",
            "employee_id",
            "employer_uuid",
            "ep_name",
        )
        .distinct()
    )


def get_people_for_overrides(overrides: DataFrame, tables: Tables) -> DataFrame:
    """Return the ``committed_people`` that may match the overrides, with their id as ``student_external_id``."""
    lines = prefilter_by_key_hash(
        tables["student_term_line_items"],
        "partner_student_id",
        overrides.select("student_external_id"),
    )
    people = committed_people(
        tables.spark, tables.replacing(student_term_line_items=lines)
    )
    return people.withColumnRenamed("student_id", "student_external_id")
