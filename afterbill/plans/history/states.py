"""Histories derived from the term system's state log.

The log is delivered at least once and out of order. It can be heavily skewed, because a line stuck in a
retry loop can account for a large share of the rows. A line's changes are ordered by ``set_on``, then ``id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.times import (
    DAY_MICROS,
    SECOND_MICROS,
    seconds_between,
    utc_date,
)
from afterbill.operators.joins import lookup_join
from afterbill.operators.medians import exact_median
from afterbill.operators.runs import collapse_value_runs
from afterbill.operators.sequences import Sequences, preceding, running_max
from afterbill.sources.tables import Source, Tables, open_tables
from afterbill.storage.journal import Journal
from afterbill.storage.scratch import materialize, write_table

IS_FINISHED = "state IN ('Committed', 'Cancelled')"

_HOT_LINES_PER_PARTITION = 16
_MAX_HOT_LINES = 10_000


def filter_valid_states(states: DataFrame, *extra_cols: str) -> DataFrame:
    """Return log rows with non-null ``line_id``, ``state`` and ``set_on``, without deduplicating."""
    return states.selectExpr(
        "id",
        "student_term_line_item_id AS line_id",
        "name AS state",
        "set_on",
        *extra_cols,
    ).where("line_id IS NOT NULL AND state IS NOT NULL AND set_on IS NOT NULL")


def build_state_sequences(tables: Tables) -> Sequences:
    """Build an ordered, deduplicated sequence of valid state changes for each line."""
    states = tables["line_item_states"]
    # The unfiltered row count comes from the Parquet footers, whereas counting valid rows would require a scan.
    return Sequences.of(
        filter_valid_states(states),
        ["line_id"],
        ["set_on", "id"],
        at_most=states.count(),
    ).distinct()


def line_state_intervals(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 history table of each line's states.

    Consecutive changes to the same state collapse into one interval. A line's intervals are contiguous,
    and the last one is open-ended.
    """
    runs = collapse_value_runs(
        build_state_sequences(open_tables(spark, source)), "state", "set_on"
    )
    intervals = runs.selectExpr(
        "line_id", "seq", "state", "run_rows AS events", "valid_from", "valid_to"
    )
    with Journal(spark, output_dir).new_version() as version:
        return write_table(intervals, version.add("intervals"))


def state_transition_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute transition counts and wait times for each pair of states, including exact medians."""
    changes = (
        build_state_sequences(open_tables(spark, source))
        .scan(before=preceding("struct(state, set_on)"))
        .rows()
    )
    transitions = materialize(
        changes.where("before IS NOT NULL").selectExpr(
            "line_id",
            "before.state AS from_state",
            "state AS to_state",
            f"(unix_micros(set_on) - unix_micros(before.set_on)) / {SECOND_MICROS} AS seconds",
        )
    )
    group_cols = ["from_state", "to_state"]
    stats = transitions.groupBy(group_cols).agg(
        *named_exprs(
            moves="count(1)",
            line_count="count(DISTINCT line_id)",
            mean_seconds="avg(seconds)",
            max_seconds="max(seconds)",
        )
    )
    return lookup_join(
        stats, exact_median(transitions, group_cols, "seconds"), group_cols
    ).selectExpr(
        *group_cols,
        "moves",
        "line_count",
        "mean_seconds",
        "median AS median_seconds",
        "max_seconds",
    )


def _hot_lines(states: DataFrame) -> list[int]:
    """Return the ids of skewed lines that would each fill about a sixteenth of a shuffle partition or more.

    A frequent-items sketch avoids computing a count per line. At most ``_MAX_HOT_LINES`` ids are
    returned, regardless of the size of the log.
    """
    num_partitions = int(states.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_k = min(_HOT_LINES_PER_PARTITION * num_partitions, _MAX_HOT_LINES)
    hot_lines = (
        states.agg(
            *named_exprs(
                log_rows="count(1)",
                busiest=f"approx_top_k(line_id, {top_k}, {4 * top_k})",
            )
        )
        .selectExpr("log_rows", "inline(busiest) AS (line_id, line_rows)")
        .where(f"line_rows > log_rows / {top_k}")
    )
    return [row.line_id for row in hot_lines.collect()]


def daily_lines_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lines in each state at the end of every UTC day, which shows the backlog awaiting commit.

    To avoid exploding lines to one row per day, each change emits +1 for the new state and -1 for the
    previous one, and the counts are a running sum of the daily deltas. Most lines have few changes, which
    are shuffled once, by line. Only skewed lines are pre-aggregated to one change per day and state, so
    their window size is bounded by the date range. The counts are exact on both paths.
    """
    states = filter_valid_states(open_tables(spark, source)["line_item_states"])
    is_hot = F.col("line_id").isin(_hot_lines(states))
    preaggregated = (
        states.where(is_hot)
        .groupBy("line_id", utc_date("set_on"), "state")
        .agg(*named_exprs(last="max(struct(set_on, id))"))
        .select("line_id", "state", "last.*")
    )
    changes = (
        states.where(~is_hot)
        .unionByName(preaggregated)
        # These rows compress well. Without an explicit partition count, AQE would coalesce them into larger sorts.
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "line_id")
        .selectExpr(
            "set_on",
            "state",
            "lag(state) OVER (PARTITION BY line_id ORDER BY set_on, id) AS left_state",
        )
        .withColumn("as_of", utc_date("set_on"))
    )
    deltas = materialize(
        changes.selectExpr(
            "as_of", "stack(2, state, 1, left_state, -1) AS (state, change)"
        )
        .where("state IS NOT NULL")
        .groupBy("as_of", "state")
        .agg(*named_exprs(change="sum(change)"))
    )
    start_date, end_date = (
        F.lit(day).cast("date")
        for day in deltas.selectExpr("min(as_of)", "max(as_of)").first()
    )
    date_spine = (
        deltas.select("state")
        .distinct()
        .select(F.explode(F.sequence(start_date, end_date)), "state", F.lit(0))
    )
    return (
        deltas.union(date_spine)
        .groupBy("as_of", "state")
        .agg(
            *named_exprs(
                line_count="sum(sum(change)) OVER (PARTITION BY state ORDER BY as_of)"
            )
        )
    )


def sync_delay_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily warehouse sync delays and out-of-order counts for state changes.

    A change is out of order if a later change of the same line arrived strictly before it. These metrics
    indicate how long an audit should wait for late-arriving data.
    """
    # A change with a null line id is not compared with other changes, so it is keyed by its own id.
    deliveries = open_tables(spark, source)["line_item_states"].selectExpr(
        "id",
        "student_term_line_item_id IS NULL AS lineless",
        "coalesce(student_term_line_item_id, id) AS owner",
        "set_on",
        "synced_at",
    )
    # Break synced_at ties by set_on, so changes that arrived together are in order relative to each other.
    arrivals = Sequences.of(
        deliveries, ["owner", "lineless"], ["synced_at", "set_on", "id"]
    ).distinct()
    return (
        arrivals.scan(newest_seen=running_max("set_on"))
        .rows()
        .groupBy(utc_date("synced_at").alias("sync_day"))
        .agg(
            *named_exprs(
                deliveries="sum(copies)",
                events="count(1)",
                undated="count_if(set_on IS NULL)",
                over_1d=f"count_if(unix_micros(synced_at) - unix_micros(set_on) > {DAY_MICROS})",
                out_of_order="count_if(newest_seen > set_on)",
            ),
            F.max(seconds_between("set_on", "synced_at")).alias("max_delay_seconds"),
        )
    )
