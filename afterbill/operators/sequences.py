"""Skew-aware window calculations per key (previous value, running sum and so on).

A window partitioned by key sorts all rows of a key in one task. This module samples the input to detect
hot keys and compute boundaries that split them into evenly sized slices, then evaluates windows per
slice. Hot-key rows are materialized once and each of their slices is aggregated to one summary row.
Each slice's window result is then combined with the summaries of the key's other slices. Results are
exact: sampling only affects partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.operators.joins import lookup_join
from afterbill.storage.scratch import materialize

MIN_SLICE_ROWS = 32_768
MAX_SLICES = 65_536
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32

_PRECEDING_WINDOW = (
    "OVER ({partition} {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_RUNNING_WINDOW = "OVER ({partition} {order} ROWS UNBOUNDED PRECEDING)"
_FULL_WINDOW = "OVER ({partition} {order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


@dataclass(frozen=True)
class WindowMeasure:
    """SQL templates that define one window calculation.

    ``inside`` is the window over the rows of a slice, ``summary`` aggregates a slice to one value,
    ``outside`` is the window over a key's summaries, and ``combine`` merges the two window results.
    """

    value: str
    inside: str
    summary: str
    outside: str
    combine: str


def preceding(value: str) -> WindowMeasure:
    """Build a measure for the last non-null value before the current row."""
    window = f"last({{value}}, true) {_PRECEDING_WINDOW}"
    summary = "max_by({value}, {place}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowMeasure(
        value, window, summary, window, "coalesce({inside}, {outside})"
    )


def following(value: str) -> WindowMeasure:
    """Build a measure for the first non-null value after the current row."""
    window = "lead({value}) IGNORE NULLS OVER ({partition} {order})"
    summary = "min_by({value}, {place}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowMeasure(
        value, window, summary, window, "coalesce({inside}, {outside})"
    )


def running_sum(value: str) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null value, including the current row."""
    sum_expr = "sum({value})"
    return WindowMeasure(
        value,
        f"{sum_expr} {_RUNNING_WINDOW}",
        sum_expr,
        f"{sum_expr} {_PRECEDING_WINDOW}",
        "{inside} + coalesce({outside}, 0)",
    )


def running_max(value: str) -> WindowMeasure:
    """Build a measure for the cumulative maximum, including the current row."""
    max_expr = "max({value})"
    return WindowMeasure(
        value,
        f"{max_expr} {_RUNNING_WINDOW}",
        max_expr,
        f"{max_expr} {_PRECEDING_WINDOW}",
        "greatest({inside}, {outside})",
    )


def position() -> WindowMeasure:
    """Build a measure for the 1-based row number within each key."""
    return running_sum("1")


def key_total(value: str) -> WindowMeasure:
    """Build a measure for the sum of a value over all rows of each key."""
    window = f"sum({{value}}) {_FULL_WINDOW}"
    return WindowMeasure(
        value, window, "sum({value})", window, "coalesce({outside}, {inside})"
    )


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by key and sorted in ascending order. Chained operations share one shuffle."""

    _sliced: DataFrame
    _keys: list[str]
    _order: list[str]
    _has_hot_keys: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        at_most: int | None = None,
    ) -> Self:
        """Partition by ``keys`` (empty for a global sequence) and sort by ``order``. Only duplicates may tie.

        The input is counted and sampled eagerly, so materialize it first if it is expensive to compute.
        Pass a tight upper bound on the row count as ``at_most`` to skip the count.
        """
        if not keys:
            # Always 0, but not a literal, which the optimizer would constant-fold, leaving no join key.
            df = df.selectExpr("*", f"hash({order[0]}) % 1 AS _all")
            keys = ["_all"]
        keys, sort_key = list(keys), _sort_key(order)
        boundaries_df, max_boundaries = _find_slice_boundaries(
            df, keys, sort_key, df.count() if at_most is None else at_most
        )
        if max_boundaries:
            hot_df = lookup_join(
                df.selectExpr("*", "0 AS _slice"),
                F.broadcast(boundaries_df),
                keys,
                "inner",
                match_nulls=True,
            )
            # Binary search for the slice index: the number of the key's boundaries at or before the row.
            for step in (
                2**power for power in reversed(range(max_boundaries.bit_length()))
            ):
                boundary_reached = f"get(_cuts, _slice + {step - 1}) <= {sort_key}"
                hot_df = hot_df.withColumn(
                    "_slice", F.expr(f"_slice + if({boundary_reached}, {step}, 0)")
                )
            # _hot is constant on each side of the union, so slice summaries read only the materialized hot rows.
            cold_df = lookup_join(
                df,
                F.broadcast(boundaries_df.select(keys)),
                keys,
                "left_anti",
                match_nulls=True,
            )
            hot_df = materialize(hot_df.drop("_cuts")).selectExpr("*", "true AS _hot")
            df = cold_df.selectExpr("*", "0 AS _slice", "false AS _hot").union(hot_df)
        return cls(df, keys, list(order), max_boundaries > 0)

    @classmethod
    def of_small_keys(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Create sequences without counting or sampling. Each key's rows must fit in one task."""
        return cls(df, list(keys), list(order), False)

    def distinct(self, copies: str = "copies") -> Self:
        """Deduplicate rows and store each row's occurrence count in the ``copies`` column.

        Duplicates are adjacent after sorting, so this needs no extra shuffle. Only hot keys are
        pre-aggregated, because many identical rows make a key hot but cannot be split across slices.
        """
        df = self._sliced.selectExpr("*", "1L AS _copies")
        if self._has_hot_keys:
            hot_counts_df = (
                df.where("_hot")
                .groupBy(self._sliced.columns)
                .agg(*named_exprs(_copies="count(1)"))
            )
            df = df.where("NOT _hot").union(hot_counts_df)
        window = " ".join(_window_clauses(self._partition(), self._order).values())
        marked_df = df.selectExpr(
            *self._sliced.columns,
            f"sum(_copies) OVER ({window} RANGE CURRENT ROW) AS {copies}",
            f"lag({_sort_key(self._order)}) OVER ({window}) <=> {_sort_key(self._order)} AS _repeat",
        )
        return replace(self, _sliced=marked_df.where("NOT _repeat").drop("_repeat"))

    def scan(self, **measures: WindowMeasure) -> Self:
        """Add one column per measure."""
        window = _window_clauses(self._partition(), self._order)
        slice_exprs = {
            name: m.inside.format(value=f"({m.value})", **window)
            for name, m in measures.items()
        }
        result_df = self._sliced.select("*", *named_exprs(**slice_exprs))
        if self._has_hot_keys:
            cross_slice_df = F.broadcast(self._other_slices(measures))
            combined_cols = {
                name: F.expr(m.combine.format(inside=name, outside=f"_outside_{name}"))
                for name, m in measures.items()
            }
            result_df = lookup_join(
                result_df, cross_slice_df, [*self._keys, "_slice"], match_nulls=True
            )
            result_df = result_df.withColumns(combined_cols).drop(
                *(f"_outside_{name}" for name in measures)
            )
        return replace(self, _sliced=result_df)

    def where(self, condition: str) -> Self:
        """Filter the rows used by subsequent scans."""
        return replace(self, _sliced=self._sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the rows with their computed columns, dropping the internal ones."""
        return self._sliced.drop("_slice", "_hot", "_all")

    def middle(self) -> DataFrame:
        """Return each key's distinct median rows: one, or two if the median falls between them.

        For a hot key, row counts per slice identify the slice containing the median, and only that is sorted.
        """
        df = self._sliced.selectExpr("*", "0L AS _tilt")
        if self._has_hot_keys:
            slice_keys = [*self._keys, "_slice"]
            median_slices_df = _find_median_rows(
                df.where("_hot").select(*slice_keys, "_tilt"), self._keys, ["_slice"]
            )
            df = lookup_join(
                self._sliced,
                F.broadcast(median_slices_df),
                slice_keys,
                match_nulls=True,
            )
            df = df.where("NOT _hot OR _tilt IS NOT NULL").fillna(0, ["_tilt"])
        return _find_median_rows(df, self._partition(), self._order).drop(
            "_slice", "_hot", "_all", "_tilt"
        )

    def _partition(self) -> list[str]:
        # Partitioning by _hot lets Spark push the hot-row filter down below earlier windows.
        return [*self._keys, "_hot", "_slice"] if self._has_hot_keys else self._keys

    def _other_slices(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute cross-slice window results for each hot-key slice, at most two rows per boundary."""
        sort_key = _sort_key(self._order)
        window = _window_clauses(self._keys, ["_slice"])
        summary_exprs = {
            name: m.summary.format(value=f"({m.value})", place=sort_key)
            for name, m in measures.items()
        }
        cross_slice_exprs = {
            f"_outside_{name}": m.outside.format(value=name, **window)
            for name, m in measures.items()
        }
        summaries_df = (
            self._sliced.where("_hot")
            .groupBy(*self._keys, "_slice")
            .agg(*named_exprs(**summary_exprs))
        )
        return summaries_df.select(
            *self._keys, "_slice", *named_exprs(**cross_slice_exprs)
        )


def _sort_key(order: Sequence[str]) -> str:
    return f"struct({', '.join(order)})"


def _window_clauses(keys: list[str], order: list[str]) -> dict[str, str]:
    return {
        "partition": f"PARTITION BY {', '.join(keys)}",
        "order": f"ORDER BY {', '.join(order)}",
    }


def _find_median_rows(
    df: DataFrame, partition: list[str], order: list[str]
) -> DataFrame:
    """Return the distinct median rows: those whose occurrence count is at least ``abs(_tilt)``.

    ``_tilt`` is the number of preceding rows minus the number of following rows. In the input, it holds
    that difference for the partition as a whole.
    """
    imbalance_expr = f"_tilt + 2 * sum(_rows) {_RUNNING_WINDOW} - _rows - sum(_rows) {_FULL_WINDOW}".format(
        **_window_clauses(partition, order)
    )
    counts_df = df.groupBy(df.columns).agg(*named_exprs(_rows="count(1)"))
    return (
        counts_df.withColumn("_tilt", F.expr(imbalance_expr))
        .where("abs(_tilt) <= _rows")
        .drop("_rows")
    )


def _find_slice_boundaries(
    df: DataFrame, keys: list[str], place: str, total: int
) -> tuple[DataFrame | None, int]:
    """Return sorted boundaries for keys larger than one slice, and the maximum boundary count per key.

    Slice size scales with the input, so there are at most about ``MAX_SLICES`` boundaries and
    ``_SAMPLES_PER_SLICE`` times as many sampled rows. This bound makes the broadcasts safe. Boundaries
    are collected to the driver so that retried tasks see the same values.
    """
    spark = df.sparkSession
    num_slices = min(
        _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )
    rows_per_slice = max(total // num_slices, MIN_SLICE_ROWS)
    if total <= rows_per_slice:
        return None, 0
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries = (
        df.selectExpr(*keys, f"{place} AS _place")
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _place) AS _rank",
        )
        .where(f"_rank % {samples_per_slice} = 0")
        .groupBy(keys)
        .agg(*named_exprs(_cuts="sort_array(collect_set(_place))"))
        .toArrow()
    )
    if not boundaries.num_rows:
        return None, 0
    return spark.createDataFrame(boundaries), max(
        len(key_boundaries) for key_boundaries in boundaries["_cuts"]
    )
