"""Shorthand for aliasing SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
