"""Store override verdicts partitioned by month, so individual months can be backfilled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.times import utc_month_label
from afterbill.plans.audit.overrides import override_verdicts
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.journal import Journal
from afterbill.storage.tables import PeriodPartitionedTable

_SCHEMA = (
    "override_id bigint, key string, updated_at timestamp, commit_date timestamp, line_created_at timestamp, "
    "payment_reason string, status string, late_seconds bigint, period string"
)


def store_verdicts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    periods: Sequence[str] | None = None
) -> DataFrame:
    """Write the ``verdicts`` table, partitioned by period, and return it.

    A period is the UTC month of an override's last update as 'YYYY-MM', or 'undated'. Pass ``periods``
    to backfill, e.g. after an allow-list change: only overrides in those periods are reclassified, their
    partitions are overwritten atomically, and the files of other partitions are left untouched.
    """
    journal = Journal(spark, output_dir)
    table = PeriodPartitionedTable(journal, "verdicts", _SCHEMA)
    period = F.coalesce(utc_month_label("updated_at"), F.lit("undated"))
    tables = open_tables(spark, source)
    if periods is not None:
        overrides = tables["tuition_eligibility_overrides"].where(
            period.isin(list(periods))
        )
        tables = tables.replacing(tuition_eligibility_overrides=overrides)
    with journal.new_version() as version:
        table.replace(
            version,
            override_verdicts(spark, tables).withColumn("period", period),
            periods,
        )
    return table.read()


def count_verdicts_by_period(verdicts: DataFrame) -> DataFrame:
    """Count the rows of a stored verdict table by period and status."""
    return verdicts.groupBy("period", "status").agg(*named_exprs(overrides="count(1)"))
