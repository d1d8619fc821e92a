"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterbill.functions.expressions import named_exprs
from afterbill.operators.sequences import Sequences


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` of each group's non-null values, averaging the middle two for even counts.

    Unlike Spark's built-in ``median``, this does not buffer a whole group in one task's memory. ``df`` is
    scanned more than once, so materialize it first if it is expensive to compute.
    """
    values = df.select(*keys, value_col).where(f"{value_col} IS NOT NULL")
    return (
        Sequences.of(values, keys, [value_col])
        .middle()
        .groupBy(*keys)
        .agg(*named_exprs(median=f"avg({value_col})"))
    )
