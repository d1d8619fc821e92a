"""Reader for the manually maintained allow-list of student keys whose overrides are excluded from reports."""

from pyspark.sql import DataFrame, SparkSession


def read_allow_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-column CSV file, or a directory of them, as ``permitted_key`` rows.

    Byte-order marks, headers and blank lines are skipped. Entries are not trimmed or deduplicated.
    A line with extra columns is kept verbatim, so a key followed by a comment does not match that key.
    """
    entries = spark.read.schema("permitted_key string, whole_line string").csv(
        str(path),
        header=True,
        multiLine=True,
        escape='"',
        columnNameOfCorruptRecord="whole_line",
    )
    if not entries.inputFiles():
        raise FileNotFoundError(
            f"no allow-list at {path}; Spark skips empty files and names that start with _ or ."
        )
    keys = entries.selectExpr(
        r"coalesce(btrim(whole_line, '\r\n'), permitted_key) AS permitted_key"
    )
    return keys.where("permitted_key != ''")
