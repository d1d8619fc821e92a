"""Maintain a table of the latest committed line per student key."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.text import term_key
from afterbill.functions.times import utc_year
from afterbill.plans.audit.lines import top_ranked_line
from afterbill.storage.journal import Journal
from afterbill.storage.scratch import materialize
from afterbill.storage.tables import KeyedTable, term_zone_expr

_SCHEMA = "key string, commit_date timestamp, payment_reason string, created_at timestamp, line_count bigint"
_LINE_FIELDS = ["commit_date", "payment_reason", "created_at"]


def split_into_yearly_batches(lines: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split committed lines into labelled batches by UTC creation year, with undated lines last."""
    lines = lines.select(
        "term_code", "student_id", *_LINE_FIELDS, utc_year("created_at").alias("year")
    )
    lines = materialize(lines, folder_per="year")
    years = [row.year for row in lines.select("year").distinct().collect()]
    years.sort(key=lambda year: (year is None, year))
    return [
        (f"created-{year or 'undated'}", lines.where(F.col("year").eqNullSafe(year)))
        for year in years
    ]


def upsert_latest_lines(
    spark: SparkSession,
    batches: Iterable[tuple[str, DataFrame]],
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert labelled batches of committed lines into the ``latest_lines`` table and return it.

    An existing line is replaced only by a higher-ranked one, so the result is independent of batch order.
    ``line_count`` is the cumulative number of lines for each key.
    """
    journal = Journal(spark, output_dir)
    table = KeyedTable(journal, "latest_lines", _SCHEMA, ["key"], term_zone_expr("key"))
    merge_exprs = [
        top_ranked_line()[name].alias(name) for name in _LINE_FIELDS
    ] + named_exprs(line_count="sum(line_count)")
    for label, lines in batches:
        if not journal.has(label):
            incoming = lines.select(
                term_key("student_id").alias("key"),
                *_LINE_FIELDS,
                *named_exprs(line_count="1L"),
            )
            with journal.new_version(label) as version:
                table.merge(version, incoming, *merge_exprs)
    return table.read()
