"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = [
    *(
        "text_hash",
        "aside_2",
        "row",
        "count",
        "first",
        "hash",
        "lines",
        "doomed",
        "words",
        "tokens",
        "features",
    ),
    *(
        "node",
        "grams",
        "stays",
        "repeats",
        "component_id",
        "kept",
        "n_words",
        "n_hit",
        "spans",
        "score",
        "rare",
    ),
    *("length", "start", "offset", "ids", "payload", "digest", "stop", "base", "a.b c"),
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ter",
    "un",
    "sha",
    "ré",
    "po",
    "din",
    "vu",
    "ne",
    "ga",
    "Bel",
    "os",
]
_COLUMN_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def tokenize_words(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(word_pattern, (text or "").encode().lower().decode())


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null or duplicate ids, duplicate rows, no words, unusual whitespace or very long text."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 60)
    null_id_text = generate_text(rng, 30)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-4, "One"),
        (-5, "É é x \x85y z \x1cw\x00 😀 <|endoftext|> İ.\r\n\r\n  it's 4,5"),
        (-6, duplicate_text),
        (-6, duplicate_text),
        (-6, generate_text(rng, 25)),
        (None, null_id_text),
        (None, None),
        (2**62, null_id_text),
        (-7, "\n".join(generate_text(rng, 15) for _ in range(2_000))),
        (-8, "x" * 5_000),
    ]


def table(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    schema = pa.schema(
        {
            name: _COLUMN_TYPES[dtype]
            for name, dtype in map(str.split, schema_ddl.split(","))
        }
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark, rows: Iterable[tuple], schema_ddl: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema_ddl)).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMNS``, with its own name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(
    rows: list[dict], replaced: Iterable[str] = ()
) -> None:
    assert all(
        row[name] == name
        for row in rows
        for name in set(COLLIDING_COLUMNS) - set(replaced)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()


def to_multiset(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_corpus(
    corpus_dir: Path, documents=(), labels=(), benchmark=(), pages=()
) -> str:
    """Write the corpus tables to ``corpus_dir``, empty unless rows are given."""
    pq.write_table(
        table(documents, "doc_id long, text string"), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        table(labels, "doc_id long, quality int, toxic int"),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        table(benchmark, "item_id long, text string"), corpus_dir / "benchmark.parquet"
    )
    pq.write_table(
        table(pages, "page_id long, url string, html string"),
        corpus_dir / "pages.parquet",
    )
    return str(corpus_dir)
