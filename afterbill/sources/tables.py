"""Batch and streaming access to the source tables."""

from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache, partial
from os import PathLike
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from afterbill.session import enable_skew_join_optimization, run_concurrently
from afterbill.sources.schemas import SCHEMAS, SchemaError, find_schema_errors
from afterbill.storage.files import Folder
from afterbill.storage.scratch import materialize


def _select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    """Select only a table's declared columns, dropping extras such as partition columns."""
    columns = list(SCHEMAS[name])
    return df if df.columns == columns else df.select(columns)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        _infer_schema(spark, path, Folder(spark, path).modified())
    ).parquet(path)


@lru_cache(maxsize=256)
def _infer_schema(spark: SparkSession, path: str, modified: int | None) -> StructType:
    """Infer a Parquet schema. Inference runs a Spark job, so the result is cached until ``modified`` changes."""
    return spark.read.parquet(path).schema


class Tables:
    """Provides access to the source tables by name.

    A name resolves to the DataFrame passed under that name, otherwise to the table in the catalog
    ``database``, otherwise to ``NAME.parquet`` (a file or a directory) in ``folder``. Each table's schema
    is validated on first use, raising ``SchemaError`` on a mismatch. With ``shared``, override statuses
    are computed once and reused by all jobs that receive this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        database: str | None = None,
        shared: bool = False,
        **dataframes: DataFrame,
    ):
        if unknown_tables := dataframes.keys() - SCHEMAS.keys():
            raise SchemaError(
                f"no such source table: {', '.join(sorted(unknown_tables))}"
            )
        enable_skew_join_optimization(spark)
        self.spark = spark
        self._folder = folder
        self._database = database
        self._shared = shared
        self._given = dataframes
        self._opened: dict[str, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}
        self._derived: dict[Hashable, DataFrame] = {}

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, **options: bool) -> Self:
        """Read all source tables from a database in the session catalog."""
        return cls(spark, database=database, **options)

    def replacing(self, **dataframes: DataFrame) -> Self:
        """Return a copy with some tables replaced by the given DataFrames. Derived results are not shared."""
        merged_dataframes = self._given | dataframes
        new_tables = type(self)(
            self.spark, self._folder, database=self._database, **merged_dataframes
        )
        new_tables._opened = {
            name: df for name, df in self._opened.items() if name not in dataframes
        }
        new_tables._stored = self._stored
        return new_tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = _select_declared_columns(name, self._open(name))
        return self._opened[name]

    def derived(self, name: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the result of ``build``, materialized once if shared and otherwise left lazy for the optimizer."""
        if not self._shared:
            return build()
        if name not in self._derived:
            self._derived[name] = materialize(build())
        return self._derived[name]

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Return a table as a stream, using the supplied streaming DataFrame or reading files as they arrive."""
        df = self._open(name)
        if name in self._given:
            return _select_declared_columns(name, df)
        # The default maxFileAge permanently skips files more than a week older than the newest file.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        if self._database:
            return _select_declared_columns(
                name, reader.table(f"{self._database}.{name}")
            )
        path = self._path(f"{name}.parquet")
        if not Folder(self.spark, path).exists():
            # The streaming file source accepts a single file only as a glob pattern.
            path = self._path(f"{{{name}.parquet}}")
        return _select_declared_columns(name, reader.schema(df.schema).parquet(path))

    def check(self, names: Iterable[str] = tuple(SCHEMAS)) -> None:
        """Validate schemas, raising ``SchemaError`` with every missing table, missing column and type mismatch."""
        errors_per_table = run_concurrently(
            self.spark, *(partial(self._faults, name) for name in names)
        )
        errors = [error for table_errors in errors_per_table for error in table_errors]
        if errors:
            raise SchemaError("; ".join(errors))

    def _open(self, name: str) -> DataFrame:
        if errors := self._faults(name):
            raise SchemaError("; ".join(errors))
        return self._find(name)

    def _find(self, name: str) -> DataFrame:
        """Resolve a table with its actual, unvalidated schema, caching the lookup."""
        if name in self._given:
            return self._given[name]
        if name not in self._stored and self._database:
            self._stored[name] = self.spark.table(f"{self._database}.{name}")
        elif name not in self._stored:
            self._stored[name] = _read_parquet(
                self.spark, self._path(f"{name}.parquet")
            )
        return self._stored[name]

    def _faults(self, name: str) -> list[str]:
        try:
            return find_schema_errors(name, self._find(name).schema)
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]

    def _path(self, relative_path: str) -> str:
        if self._folder is None:
            raise SchemaError(
                f"no DataFrame and no folder was given for {relative_path}"
            )
        return f"{self._folder}/{relative_path}"


Source = str | PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source``: wrap a directory path in ``Tables``, or return an existing instance as is."""
    return source if isinstance(source, Tables) else Tables(spark, str(source))
