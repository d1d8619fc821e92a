"""Extract employee and employer IDs from payment decision JSON payloads."""

from pyspark.sql import DataFrame, SparkSession

from afterbill.functions.payloads import with_payload_ids
from afterbill.operators.joins import mark_matches
from afterbill.sources.tables import Source, Tables, open_tables
from afterbill.storage.journal import Journal
from afterbill.storage.scratch import materialize


def get_classified_payloads(tables: Tables) -> DataFrame:
    """Return payment decisions with ``employee_id``, ``employer_uuid`` and the payload validation ``status``."""
    decisions = with_payload_ids(tables["payment_decisions"])
    status = """CASE WHEN supporting_information IS NULL THEN 'missing'
                     WHEN NOT readable THEN 'malformed'
                     WHEN employer_uuid IS NULL THEN 'no_employer'
                     WHEN NOT known THEN 'unknown_employer'
                     ELSE 'ok' END AS status"""
    employers = tables["partners"].selectExpr("uuid AS employer_uuid")
    return mark_matches(decisions, employers, "known").selectExpr("*", status)


def decision_payload_extract(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Extract the employee and employer IDs from each payment decision, with a status explaining missing values.

    Payloads that are not a single complete JSON object are also written, with their raw text, to the
    ``quarantine`` output.
    """
    extracted = materialize(
        get_classified_payloads(open_tables(spark, source)).selectExpr(
            "id AS decision_id",
            "employee_id",
            "employer_uuid",
            "status",
            "if(status = 'malformed', supporting_information, NULL) AS raw_text",
        )
    )
    malformed = extracted.where("status = 'malformed'").select(
        "decision_id", "raw_text"
    )
    with Journal(spark, output_dir).new_version() as version:
        malformed.write.parquet(version.add("quarantine"))
    return extracted.drop("raw_text")
