"""Employer attribution for overrides, and per-employer export of late overrides."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.expressions import named_exprs
from afterbill.operators.joins import lookup_join
from afterbill.plans.audit.overrides import get_audited_overrides, late_overrides
from afterbill.plans.audit.people import get_people_for_overrides
from afterbill.sources.tables import Source, open_tables
from afterbill.storage.csv_reports import write_report
from afterbill.storage.journal import Journal
from afterbill.storage.scratch import materialize

_STUDENT_AT_SCHOOL = ["student_external_id", "academic_partner_id"]
_DELIVERED_COLUMNS = [
    "override_id",
    "key",
    "updated_at",
    "reason",
    "tuition_eligible",
    "comment",
]


def _with_same_school_employer(overrides: DataFrame, people: DataFrame) -> DataFrame:
    """Add the ``employers`` count for each override's student id and school, and the employer if unique."""
    same_school_employers = people.groupBy(_STUDENT_AT_SCHOOL).agg(
        *named_exprs(
            employers="count(DISTINCT employer_uuid)",
            employer_uuid="if(count(DISTINCT employer_uuid) = 1, min(employer_uuid), NULL)",
            ep_name="if(count(DISTINCT employer_uuid) = 1, min(ep_name), NULL)",
        )
    )
    return lookup_join(overrides, same_school_employers, _STUDENT_AT_SCHOOL)


def override_employer_by_partner(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each override's employer by joining on both student id and school.

    ``listing_rows`` and ``foreign_employers`` show where joining on student id alone, as
    ``override_listing`` does, duplicates the override or matches an employer from another school.
    """
    tables = open_tables(spark, source)
    people = get_people_for_overrides(tables["tuition_eligibility_overrides"], tables)
    people = materialize(people.select(*_STUDENT_AT_SCHOOL, "employer_uuid", "ep_name"))
    counts_by_student_id = people.groupBy("student_external_id").agg(
        *named_exprs(people="count(1)", all_employers="count(DISTINCT employer_uuid)")
    )
    overrides = _with_same_school_employer(get_audited_overrides(tables), people)
    return lookup_join(
        overrides, counts_by_student_id, ["student_external_id"]
    ).selectExpr(
        "override_id",
        "coalesce(people, 1) AS listing_rows",
        "coalesce(employers, 0) AS employers",
        "employer_uuid",
        "ep_name",
        "coalesce(all_employers, 0) - coalesce(employers, 0) AS foreign_employers",
    )


def employer_report_folders(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each late override once, as CSV partitioned by employer, and return the manifest.

    Overrides whose employer is unknown or ambiguous go to the recipient 'unassigned'. The ``delivery``
    and ``manifest`` outputs fully replace the previous version, so no stale recipient remains.
    """
    tables = open_tables(spark, source)
    late_df = materialize(
        late_overrides(tables).select(*_DELIVERED_COLUMNS, *_STUDENT_AT_SCHOOL)
    )
    late_df = _with_same_school_employer(
        late_df, get_people_for_overrides(late_df, tables)
    )
    records = materialize(
        late_df.selectExpr(
            *_DELIVERED_COLUMNS,
            "coalesce(employer_uuid, 'unassigned') AS recipient",
            "ep_name"
        )
    )
    manifest = records.groupBy("recipient").agg(
        *named_exprs(
            ep_name="min(ep_name)",
            record_count="count(1)",
            first_updated_at="min(updated_at)",
            last_updated_at="max(updated_at)",
        )
    )
    with Journal(spark, output_dir).new_version() as version:
        # Range partitioning keeps a small employer in one file and splits a very large one across tasks.
        num_partitions = spark.sparkContext.defaultParallelism
        partitioned_df = records.drop("ep_name").repartitionByRange(
            num_partitions, "recipient", "override_id"
        )
        write_report(partitioned_df, version.add("delivery"), folder_per="recipient")
        write_report(manifest, version.add("manifest"))
    return manifest
