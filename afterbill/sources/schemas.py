"""Declared schemas of the source tables.

Only ``id`` columns are assumed to be non-null and unique. The state log is the exception: it has
at-least-once delivery, and rows with the same ``id`` are exact duplicates.
"""

from pyspark.sql.types import StructType

SCHEMAS: dict[str, dict[str, str]] = {
    "partners": {"id": "bigint", "uuid": "string", "kind": "string", "name": "string"},
    "staff_users": {"id": "bigint", "last_name": "string"},
    "student_term_line_items": {
        "id": "bigint",
        "term_code": "string",
        "partner_student_id": "string",
        "member_uuid": "string",
        "academic_partner_id": "bigint",
        "current_state_name": "string",
        "current_payment_decision_id": "bigint",
        "created_at": "timestamp",
    },
    "line_item_states": {
        "id": "bigint",
        "student_term_line_item_id": "bigint",
        "name": "string",
        "set_on": "timestamp",
        "synced_at": "timestamp",
    },
    "payment_decisions": {
        "id": "bigint",
        "student_term_line_item_id": "bigint",
        "payment_reason": "string",
        "supporting_information": "string",
        "created_at": "timestamp",
    },
    "invoices": {"id": "bigint", "state": "string", "updated_at": "timestamp"},
    "student_line_items": {
        "id": "bigint",
        "invoice_id": "bigint",
        "student_external_id": "string",
        "member_uuid": "string",
        "academic_partner_id": "bigint",
        "created_at": "timestamp",
    },
    "term_line_items": {
        "id": "bigint",
        "student_line_item_id": "bigint",
        "term_code": "string",
        "cost_cents": "bigint",
        "funded_cents": "bigint",
    },
    "legacy_line_items": {
        "term_code": "string",
        "partner_student_id": "string",
        "member_uuid": "string",
        "benefit_locked_on": "timestamp",
        "net_ta_cents": "bigint",
        "employer_payment_obligation": "bigint",
    },
    "tuition_eligibility_overrides": {
        "id": "bigint",
        "term_code": "string",
        "student_external_id": "string",
        "academic_partner_id": "bigint",
        "actor_id": "bigint",
        "reason": "string",
        "tuition_eligible": "boolean",
        "comment": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "payor_control_flags": {
        "id": "bigint",
        "term_code": "string",
        "member_uuid": "string",
        "academic_partner_id": "bigint",
        "approved_amount": "bigint",
        "description": "string",
        "created_at": "timestamp",
        "deleted_at": "timestamp",
    },
    "permitted_keys": {"permitted_key": "string"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def get_schema_ddl(table_name: str) -> str:
    """Return a table's declared schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[table_name].items()
    )


def find_schema_errors(table_name: str, actual_schema: StructType) -> list[str]:
    """Return one error message per missing column or type mismatch. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    return [
        (
            f"{table_name}.{column} is {actual_types[column]}, expected {expected_type}"
            if column in actual_types
            else f"{table_name}.{column} is missing"
        )
        for column, expected_type in SCHEMAS[table_name].items()
        if actual_types.get(column) != expected_type
    ]
