"""Collapse runs of consecutive equal values into validity intervals."""

from pyspark.sql import DataFrame

from afterbill.operators.sequences import (
    Sequences,
    following,
    key_total,
    position,
    preceding,
)


def collapse_value_runs(
    sequences: Sequences, value_col: str, time_col: str
) -> DataFrame:
    """Return the first row of each run of consecutive rows with the same non-null ``value_col``.

    Adds ``seq`` (the run number within its key), ``run_rows`` (the run length), ``valid_from`` (the row's
    ``time_col``) and ``valid_to`` (the next run's ``valid_from``, or null for the last run).
    """
    run_starts = (
        sequences.scan(
            _before=preceding(value_col), _at=position(), _rows=key_total("1")
        )
        .where(f"NOT {value_col} <=> _before")
        .scan(seq=position(), valid_to=following(time_col), _next_at=following("_at"))
    )
    run_length_expr = "coalesce(_next_at, _rows + 1) - _at AS run_rows"
    return (
        run_starts.rows()
        .selectExpr("*", run_length_expr, f"{time_col} AS valid_from")
        .drop("_before", "_at", "_rows", "_next_at")
    )
