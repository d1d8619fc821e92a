"""Skew-resistant joins that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_BLOCK = 4096


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    Adaptive query execution only splits a skewed partition if both join inputs come directly from a
    shuffle. A table just grouped by the join key needs no shuffle, so a plain join leaves the hot key in
    one task. Null-safe equality partitions by different expressions, which forces the shuffle. It is
    therefore always used, and null keys are dropped from ``lookup_df`` unless ``match_nulls`` is set.
    """
    if not match_nulls:
        lookup_df = lookup_df.where(
            " AND ".join(f"{column} IS NOT NULL" for column in on)
        )
    key_aliases = {column: f"_lookup_{column}" for column in on}
    condition = F.expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_key_hash(
    df: DataFrame, key: Column | str, keys_df: DataFrame
) -> DataFrame:
    """Drop rows whose ``key`` is not in the single-column ``keys_df`` to reduce downstream work.

    Only hashes are compared, since they are cheap to shuffle and sort. Null matches null. Hash collisions
    cause false positives, so correctness must not depend on non-matching rows being removed.
    """
    key_hashes = keys_df.distinct().select(
        F.xxhash64(*keys_df.columns).alias("_wanted")
    )
    return df.join(key_hashes, F.xxhash64(key) == F.col("_wanted"), "left_semi")


def mark_matches(df: DataFrame, keys_df: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``keys_df``, joining on all its columns."""
    match_flags = keys_df.distinct().selectExpr("*", f"true AS {output_col}")
    return lookup_join(df, match_flags, keys_df.columns).withColumn(
        output_col, F.expr(f"{output_col} IS NOT NULL")
    )


def repeat_rows(df: DataFrame, count_expr: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_expr`` times (at least once), numbering the copies from 1 in ``index_col``.

    Rows with large counts are first split into blocks and repartitioned across all tasks, so neither
    the array size nor a single task's output grows with the count.
    """
    num_copies = f"greatest({count_expr}, 1)"
    single_block_df = df.where(f"{num_copies} <= {_COPIES_PER_BLOCK}").selectExpr(
        "*", "1L AS _from"
    )
    multi_block_df = (
        df.where(f"{count_expr} > {_COPIES_PER_BLOCK}")
        .selectExpr(
            "*", f"explode(sequence(1L, {count_expr}, {_COPIES_PER_BLOCK})) AS _from"
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_from", *df.columns
        )
    )
    explode_expr = f"explode(sequence(_from, least(_from + {_COPIES_PER_BLOCK - 1}, {num_copies}))) AS {index_col}"
    return (
        single_block_df.union(multi_block_df)
        .selectExpr("*", explode_expr)
        .drop("_from")
    )
