"""Fuzzy matching of strings within edit distance 1, implemented as an equi-join."""

from pyspark.sql import DataFrame

from afterbill.operators.pruning import filter_by_bitmap
from afterbill.storage.scratch import materialize

# Longer segments mean fewer rows to shuffle, but more candidate pairs that differ only within one segment.
_SEGMENT_LENGTH = 3


def join_within_one_edit(
    left: DataFrame, right: DataFrame, blocking_key: str, left_col: str, right_col: str
) -> DataFrame:
    """Join rows with the same ``blocking_key`` whose strings differ by at most one code point, adding ``distance``.

    Each right string is split into three-character segments, indexed by a hash of the blocking key and
    the surrounding text. A single edit affects one segment and changes its length by at most one, so
    each left string probes the same positions with segments of two to four characters. Only strings that
    match outside a segment are compared, so a long common prefix or suffix adds no candidates, and a
    numeric segment has at most about a thousand candidates regardless of input size.

    Matches are computed eagerly and both inputs are scanned twice, so materialize the inputs first if
    they are expensive to compute.
    """

    def explode_segments(
        df: DataFrame, text_col: str, last_start: str, widths: str
    ) -> DataFrame:
        """Split each string into ``_head``, ``_piece`` and ``_tail``, with one row per segment start and width."""
        return (
            df.selectExpr(
                "*", f"explode(sequence(0, {last_start}, {_SEGMENT_LENGTH})) AS _start"
            )
            .selectExpr(
                "*",
                f"left({text_col}, _start) AS _head",
                f"explode({widths}) AS _width",
            )
            .selectExpr("*", f"substr({text_col}, _start + 1, _width) AS _piece")
            .selectExpr("*", f"substr({text_col}, _start + _width + 1) AS _tail")
            .selectExpr(
                "*", f"xxhash64({blocking_key}, _start, _head, _tail) AS _signature"
            )
        )

    remaining_length = f"length({left_col}) - _start"
    probe_segments = explode_segments(
        left.select(blocking_key, left_col).dropna().distinct(),
        left_col,
        last_start=f"length({left_col})",
        widths=f"sequence(least({_SEGMENT_LENGTH - 1}, {remaining_length}), least({_SEGMENT_LENGTH + 1}, {remaining_length}))",
    ).select("_signature", blocking_key, left_col, "_start", "_width")
    indexed_segments = explode_segments(
        right.select(blocking_key, right_col).dropna(),
        right_col,
        last_start=f"greatest(length({right_col}) - 1, 0)",
        widths=f"array({_SEGMENT_LENGTH})",
    ).select("_signature", "_piece")
    # Spark's size estimates ignore explode, so force a sort-merge join to avoid broadcasting either side.
    matches = materialize(
        probe_segments.join(indexed_segments.hint("merge"), "_signature")
        .selectExpr(
            blocking_key,
            left_col,
            f"overlay({left_col}, _piece, _start + 1, _width) AS {right_col}",
            f"levenshtein(substr({left_col}, _start + 1, _width), _piece) AS distance",
        )
        .where("distance <= 1")
        .distinct()
    )
    # Joining on the full string also removes false matches caused by hash collisions.
    matched_right = matches.join(
        filter_by_bitmap(right, right_col, matches.select(right_col)),
        [blocking_key, right_col],
    )
    return left.join(
        matched_right.select(left_col, *right.columns, "distance"),
        [blocking_key, left_col],
    )
