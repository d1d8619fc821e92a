"""Schema drift detection for payment decision JSON payloads."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.payloads import is_valid_json_object, payload_schema_signature
from afterbill.sources.tables import Source, open_tables


def _field_lister():
    """Build a UDF that lists a JSON object's distinct field paths and types; other text yields an empty array."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }

    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    def list_fields(payload):
        try:
            stack = [
                (
                    "",
                    json.loads(
                        payload, parse_int=float, parse_constant=reject_constant
                    ),
                )
            ]
        except (ValueError, RecursionError):
            return []
        fields = set()
        while stack:
            prefix, node = stack.pop()
            if isinstance(node, dict):
                fields.update(
                    (prefix + name, type_names[type(value)])
                    for name, value in node.items()
                )
                stack.extend(
                    (f"{prefix}{name}.", value) for name, value in node.items()
                )
        return [{"path": path, "json_type": json_type} for path, json_type in fields]

    return F.udf(
        list_fields, "array<struct<path: string, json_type: string>>", useArrow=True
    )


def payload_field_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List every field in the decision payloads with its type, frequency and time range.

    A field rename or type change, which would break the employer lookup, appears as one row's time range
    ending and another's beginning. Malformed payloads are dropped and the rest are grouped by schema
    signature, so only one example per schema is parsed in Python. Valid payloads whose schema Spark
    cannot infer, such as those with duplicate keys, are grouped by their raw text.
    """
    decisions = open_tables(spark, source)["payment_decisions"].where(
        "supporting_information IS NOT NULL"
    )
    schema_stats = (
        # Wrap the signature in a generator so it is evaluated once per row and not again for the filter.
        decisions.withColumn("layout", F.explode(F.array(payload_schema_signature())))
        .where(F.col("layout").isNotNull() | is_valid_json_object())
        .groupBy("layout", F.expr("if(layout IS NULL, supporting_information, NULL)"))
        .agg(
            *named_exprs(
                example="any_value(supporting_information)",
                decisions="count(1)",
                first_seen="min(created_at)",
                last_seen="max(created_at)",
            )
        )
    )
    return (
        schema_stats.select(
            "decisions", "first_seen", "last_seen", F.inline(_field_lister()("example"))
        )
        .groupBy("path", "json_type")
        .agg(
            *named_exprs(
                decisions="sum(decisions)",
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
            )
        )
    )
