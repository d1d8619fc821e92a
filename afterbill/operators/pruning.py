"""Bounded-size filters that prune most non-matching rows before they are read or shuffled.

The filters allow false positives but no false negatives, so they must be followed by an exact join.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs

MAX_SPANS = 32
SCREEN_WORDS = 1 << 20


def build_range_predicate(keys_df: DataFrame) -> Callable[[str], Column]:
    """Return a function that tests a column against ranges covering the non-null values of single-column ``keys_df``.

    Predicate pushdown lets Parquet use its statistics to skip files and pages with no matching values.
    There are at most ``MAX_SPANS`` ranges: small inputs get one per value, and larger ones are split evenly.
    """
    values = (
        keys_df.toDF("value").dropna().distinct().repartitionByRange(MAX_SPANS, "value")
    )
    ranges = (
        values.groupBy(F.spark_partition_id())
        .agg(*named_exprs(low="min(value)", high="max(value)"))
        .collect()
    )
    return lambda column: reduce(
        or_,
        (F.col(column).between(bounds.low, bounds.high) for bounds in ranges),
        F.lit(False),
    )


def filter_by_bitmap(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose ``key`` is not in the single-column ``keys_df``, without shuffling ``df``.

    Each key sets one bit in a bitmap of ``SCREEN_WORDS`` words, which bounds the broadcast size. The false
    positive rate grows with the number of keys, reaching 1% at 670,000 keys.
    """
    return split_by_bitmap(df, key, keys_df)[0]


def split_by_bitmap(
    df: DataFrame, key: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass ``filter_by_bitmap`` and definite non-matches. Null is a regular key value."""

    def word_index(column: str) -> str:
        return f"pmod(shiftright(xxhash64({column}), 6), {SCREEN_WORDS})"

    def bit_mask(column: str) -> str:
        return f"shiftleft(1L, int(xxhash64({column}) & 63))"

    bitmap = (
        keys_df.toDF("value")
        .groupBy(*named_exprs(_word=word_index("value")))
        .agg(*named_exprs(_bits=f"bit_or({bit_mask('value')})"))
    )
    is_bit_set = F.expr(f"{word_index(key)} = _word AND {bit_mask(key)} & _bits != 0")
    return df.join(F.broadcast(bitmap), is_bit_set, "left_semi"), df.join(
        F.broadcast(bitmap), is_bit_set, "left_anti"
    )
