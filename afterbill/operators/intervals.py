"""An interval self-join whose cost scales with the number of overlaps rather than quadratically with group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterbill.functions.expressions import named_exprs
from afterbill.operators.joins import lookup_join
from afterbill.operators.sequences import Sequences, running_sum
from afterbill.storage.scratch import materialize

_BLOCK_SIZE = 64


def find_overlapping_pairs(
    df: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return pairs of rows with the same key and overlapping intervals, as structs ``earlier`` and ``later``.

    Intervals are half-open, ``[start_col, end_col)``, and a null end is unbounded. Empty intervals and
    rows with null keys never overlap.

    When ranked by start, an interval overlaps exactly those later ranks that start before it ends. A
    running count over each key's start and end events finds that range of ranks, and only the rank
    blocks it intersects are joined.
    """
    intervals = df.dropna(subset=[*keys, start_col]).where(
        f"{end_col} IS NULL OR {end_col} > {start_col}"
    )
    events = intervals.selectExpr(
        *keys,
        f"{id_col} AS _id",
        f"""inline(array(
                struct(false AS _endless, {start_col} AS _time, 1 AS _opens, struct(*) AS _row),
                struct({end_col} IS NULL AS _endless, {end_col} AS _time, 0 AS _opens, NULL AS _row)))""",
    )
    running_counts = Sequences.of(
        events, keys, ["_endless", "_time", "_opens", "_id"]
    ).scan(_begun=running_sum("_opens"))
    ranked = materialize(
        running_counts.rows()
        .groupBy(*keys, "_id")
        .agg(
            *named_exprs(
                _rank="min(_begun)", _reach="max(_begun)", _row="any_value(_row, true)"
            )
        )
    )
    earlier = ranked.where("_reach > _rank").selectExpr(
        *keys,
        "_row AS earlier",
        "_rank",
        "_reach",
        f"explode(sequence((_rank + 1) div {_BLOCK_SIZE}, _reach div {_BLOCK_SIZE})) AS _block",
    )
    later = ranked.where("_rank > 1").selectExpr(
        *keys, "_row AS later", "_rank AS _other", f"_rank div {_BLOCK_SIZE} AS _block"
    )
    # Spark's size estimates ignore explode, so force a sort-merge join to avoid broadcasting the exploded side.
    pairs = lookup_join(earlier.hint("merge"), later, [*keys, "_block"], "inner")
    return pairs.where("_other > _rank AND _other <= _reach").select("earlier", "later")
