"""Strict parsing of payment decision JSON payloads.

Spark's parsers stop after the first value and ignore trailing content. Each payload is therefore parsed
inside an envelope, where trailing content either causes a syntax error or displaces a sentinel.
"""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Randomized to avoid collisions with payload content. Never appears in job output.
_SENTINEL = token_hex(8)
_USER_IDS_SCHEMA = "struct<employeeId: string, employerId: string>"
_STRING_OR_NUMBER = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"|(-?[0-9][0-9.eE+-]*+)'
# Matches values that Spark may have reformatted: floats, overflows, zero, arrays and objects.
_MAYBE_REFORMATTED = r'^(-?[0-9]+\.[0-9E-]+|"?-?Infinity"?|0)$|^[\[{]'


def _parse_payload(column: Column | str, user_schema: str) -> Column:
    """Parse a payload as the middle element of ``docs``, between two sentinels."""
    sentinel = f'{{"seal":"{_SENTINEL}"}}'
    envelope = F.concat(
        F.lit(f'{{"docs":[{sentinel},'), column, F.lit(f",{sentinel}]}}")
    )
    return F.from_json(
        envelope,
        f"docs array<struct<user: {user_schema}, seal: string>>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_object(parsed: Column) -> Column:
    first, payload, last = (F.get(parsed["docs"], i) for i in range(3))
    has_sentinels = first["seal"].eqNullSafe(_SENTINEL) & last["seal"].eqNullSafe(
        _SENTINEL
    )
    return parsed["fault"].isNull() & has_sentinels & payload.isNotNull()


def is_valid_json_object(column: str = "supporting_information") -> Column:
    """Check whether a string is exactly one complete JSON object."""
    return F.exists(F.array(_parse_payload(column, "string")), _is_single_object)


def _extract_user_field(column: str, field: str) -> Column:
    value = F.expr(f"get(_parsed.docs, 1).user.{field}")
    # Reparse with all numbers quoted to preserve their original formatting.
    reparsed = _parse_payload(
        F.regexp_replace(column, _STRING_OR_NUMBER, '"$1$2"'), _USER_IDS_SCHEMA
    )
    raw_value = F.when(
        value.rlike(_MAYBE_REFORMATTED), F.get(reparsed["docs"], 1)["user"][field]
    ).otherwise(value)
    return F.when(F.col("readable"), F.replace(raw_value, F.lit('"')))


def with_payload_ids(
    df: DataFrame, column: str = "supporting_information"
) -> DataFrame:
    """Add ``readable``, ``employee_id`` and ``employer_uuid`` from a JSON string column.

    ``readable`` is true if the string is exactly one complete JSON object. The ids are the values
    at ``user.employeeId`` and ``user.employerId`` as strings with double quotes removed, or null if
    the payload is not readable.
    """
    typed_payload = _parse_payload(column, _USER_IDS_SCHEMA)
    # A generator is evaluated once per row; a plain column would be reparsed at every reference.
    parsed_df = df.withColumn("_parsed", F.explode(F.array(typed_payload)))
    # The typed parse also fails on valid JSON where `user` is not an object, so fall back to an untyped parse.
    is_readable = _is_single_object(F.col("_parsed")) | is_valid_json_object(column)
    id_cols = {
        "employee_id": _extract_user_field(column, "employeeId"),
        "employer_uuid": _extract_user_field(column, "employerId"),
    }
    return (
        parsed_df.withColumn("readable", is_readable)
        .withColumns(id_cols)
        .drop("_parsed")
    )


def payload_schema_signature(column: str = "supporting_information") -> Column:
    """Return a signature of the payload's fields and types, or null if Spark cannot infer the schema.

    A valid payload never has the same signature as a malformed one.
    """
    envelope = F.concat(F.lit('{"doc":'), column, F.lit(f',"{_SENTINEL}":true}}'))
    return F.schema_of_variant(F.try_parse_json(envelope))
