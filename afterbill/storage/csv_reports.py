"""Read and write published reports using a shared CSV dialect."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def write_report(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    folder_per: str | None = None,
) -> None:
    """Write a DataFrame to a new directory of CSV files.

    Each file has a header row, and ``headers`` maps column names to labels. Sorted input keeps its order
    when files are read in filename order. Booleans are written as True and False, nulls as empty fields,
    and timestamps in UTC with microseconds and offset. ``folder_per`` is an optional partition column.
    """
    labels = headers or {}
    formatted = df.selectExpr(
        *(
            f"{f'initcap(string({name}))' if dtype == 'boolean' else name} AS `{labels.get(name, name)}`"
            for name, dtype in df.dtypes
        )
    )
    writer = formatted.write.options(**_CSV_OPTIONS, emptyValue="")
    (writer.partitionBy(folder_per) if folder_per else writer).csv(path)


def read_report(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    headers: Mapping[str, str],
) -> DataFrame:
    """Read report files with the given column types, failing on a header mismatch or a malformed record."""
    schema = ", ".join(
        f"`{headers[name]}` {dtype}" for name, dtype in column_types.items()
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(str(path), recursiveFileLookup=True, pathGlobFilter="*.csv").toDF(
        *column_types
    )
