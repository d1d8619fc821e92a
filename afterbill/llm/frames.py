"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterbill.operators.joins import lookup_join
from afterbill.operators.pruning import split_by_bitmap
from afterbill.storage.scratch import materialize, write_table

# Regex for a word, as a SQL literal. Spark's regexes treat only ASCII characters as whitespace.
WORD_PATTERN = r"r'\S+'"
# Composite key that distinguishes documents even when ids are null or duplicated.
DOC_KEY = ["doc_id", "text_hash"]
MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add the ``DOC_KEY`` columns, and alias all other columns except ``text`` to avoid name collisions."""
    aliased_docs = docs.toDF(*_passthrough_aliases(docs))
    return aliased_docs.withColumns(
        {"doc_id": F.expr("bigint(doc_id)"), "text_hash": F.xxhash64("text")}
    )


def restore_columns(
    df: DataFrame, docs: DataFrame, result_columns: Iterable[str]
) -> DataFrame:
    """Select the columns of ``docs`` under their original names, followed by ``result_columns``.

    ``df`` must be derived from ``with_doc_key(docs)``.
    """
    result_columns = list(result_columns)
    alias_to_name = {
        alias: name
        for alias, name in zip(_passthrough_aliases(docs), docs.columns)
        if name.lower() not in result_columns
    }
    return df.select(*alias_to_name, *result_columns).toDF(
        *alias_to_name.values(), *result_columns
    )


def _passthrough_aliases(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"aside_{index}"
        for index, name in enumerate(docs.columns)
    ]


def with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    The optimizer inlines a regular column's expression into the filters and lambdas that reference it, where it
    would be re-evaluated for every reference or array element. It cannot inline the output of a generator.
    """
    for name, expression in expressions.items():
        df = df.selectExpr("*", f"explode(array({expression})) AS {name}")
    return df


def extend_schema(df: DataFrame, columns: str) -> StructType:
    """Return the schema of ``df`` with the fields of the DDL string ``columns`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns)])


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` to wide rows, setting the session's batch size to 4 MB unless already configured.

    Several copies of each batch are held outside the JVM heap, which adds up at Spark's default of 64 MB.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return df.mapInArrow(func, schema)


def write_and_reload(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new path (scratch storage by default) and read it back, cleaning up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_table(df, path) if path else materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_annotations(
    df: DataFrame, notes: DataFrame, on: list[str], count: int
) -> DataFrame:
    """Left-join wide rows to the narrow, sparse annotations in ``notes``, with null-safe keys and minimal shuffling.

    ``count`` is an upper bound on the number of annotations, or of the elements in their arrays. If it is small
    enough, they are broadcast and ``df`` is not shuffled. Otherwise a fixed-size bitmap on the first join key lets
    unmatched rows bypass the shuffle (about 90% of them at seven million annotations).
    """
    if count <= MAX_BROADCAST_ROWS:
        return lookup_join(df, F.broadcast(notes), on, match_nulls=True)
    candidates, unmatched = split_by_bitmap(df, on[0], notes.select(on[0]))
    return lookup_join(candidates, notes, on, match_nulls=True).unionByName(
        unmatched, allowMissingColumns=True
    )


def broadcast_with_code(spark: SparkSession, helper: object) -> Broadcast:
    """Broadcast an object from this package once per Python worker, so that its caches persist across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(helper),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
