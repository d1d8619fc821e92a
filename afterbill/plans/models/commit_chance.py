"""Estimate the probability that a line in a given state is eventually committed."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.operators.joins import lookup_join
from afterbill.operators.sequences import preceding
from afterbill.plans.history.states import IS_FINISHED, build_state_sequences
from afterbill.sources.tables import Source, open_tables

_SCHEMA = (
    "academic_partner_id bigint, state string, moves bigint, commit_probability double"
)


def commit_probability_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the probability that a line is eventually committed, by school and state.

    State transitions up to a line's first commit or cancellation are modeled as a Markov chain. Spark counts
    transitions per school and state pair. Each school's small linear system is then solved exactly, so
    cycles through review and hold need no iteration limit.
    """

    def solve_commit_probabilities(counts: pa.Table) -> pa.Table:
        rows = list(
            zip(
                *(counts[name].to_pylist() for name in ("from_state", "state", "moves"))
            )
        )
        state_index = {
            state: i
            for i, state in enumerate(sorted({from_state for from_state, _, _ in rows}))
        }
        out_counts = np.zeros(len(state_index), dtype=np.int64)
        commit_counts = np.zeros(len(state_index))
        transition_counts = np.zeros((len(state_index), len(state_index)))
        for from_state, to_state, count in rows:
            out_counts[state_index[from_state]] += count
            if to_state == "Committed":
                commit_counts[state_index[from_state]] = count
            elif to_state in state_index:
                transition_counts[state_index[from_state], state_index[to_state]] = (
                    count
                )
        # States that cannot reach a commit get exactly 0. Excluding them guarantees a unique solution.
        can_commit = commit_counts > 0
        while (
            expanded := can_commit | (transition_counts @ can_commit > 0)
        ).sum() > can_commit.sum():
            can_commit = expanded
        probs = np.zeros(len(state_index))
        probs[can_commit] = np.linalg.solve(
            (np.diag(out_counts) - transition_counts)[np.ix_(can_commit, can_commit)],
            commit_counts[can_commit],
        )
        school_ids = pa.repeat(counts["academic_partner_id"][0], len(state_index))
        return pa.table(
            {
                "academic_partner_id": school_ids,
                "state": list(state_index),
                "moves": out_counts,
                "commit_probability": probs.clip(0, 1),
            }
        )

    tables = open_tables(spark, source)
    school_lookup = (
        tables["student_term_line_items"]
        .selectExpr("id AS line_id", "academic_partner_id")
        .dropna()
    )
    transitions = (
        build_state_sequences(tables)
        .scan(
            from_state=preceding("state"),
            finished=preceding(f"if({IS_FINISHED}, true, NULL)"),
        )
        .where("from_state IS NOT NULL AND finished IS NULL")
    )
    return (
        lookup_join(transitions.rows(), school_lookup, ["line_id"], "inner")
        .groupBy("academic_partner_id", "from_state", "state")
        .agg(*named_exprs(moves="count(1)"))
        .groupBy("academic_partner_id")
        .applyInArrow(solve_commit_probabilities, _SCHEMA)
    )
