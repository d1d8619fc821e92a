"""Write web archives (WARC) with payload deduplication, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from the same bytes inside a payload. Each task
therefore first emits every *candidate* record in its byte range with the offset of its successor. Pointer jumping,
first within and then across ranges, finds the candidates reachable from the start of the file. Only those are read.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from afterbill.functions.expressions import named_exprs
from afterbill.llm.files import create_file, open_file
from afterbill.llm.frames import (
    join_annotations,
    map_texts,
    get_shuffle_partitions,
    write_and_reload,
)
from afterbill.llm.warc_records import ArchiveRange, format_record
from afterbill.llm.words import iter_chunks
from afterbill.operators.joins import lookup_join
from afterbill.storage.files import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Non-alphanumeric characters allowed in a URI.
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_RECORDS_PER_BATCH = 512
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "page_id": pa.string(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload_col: str) -> Column:
    """Return the Base32-encoded SHA-1 of a column, as used in WARC headers."""
    base32_chunks = "transform(array(1, 11, 21, 31), start -> lpad(conv(substr(hex, start, 10), 16, 32), 8, '0'))"
    digits = F.expr(
        f"transform(array(sha1({payload_col})), hex -> array_join({base32_chunks}, ''))[0]"
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder, one file per partition.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID
    (nulls last) becomes a ``response`` and the rest become ``revisit`` records that refer to it. All rows
    with that ID are responses, and duplicate rows produce duplicate records. Null ``html`` becomes an
    empty payload, a null ``url`` becomes ``about:blank``, and invalid URI characters are percent-encoded.
    Other columns are ignored. Files are uncompressed if ``gzip_level`` is None. The ``_SUCCESS`` marker
    is written last, even for empty input.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    df = pages.select(
        *named_exprs(
            page_id="bigint(page_id)",
            url="coalesce(url, 'about:blank')",
            payload="binary(coalesce(html, ''))",
        )
    )
    df = df.withColumn("digest", payload_digest("payload")).withColumn(
        "record_id", _record_id()
    )

    page_metadata = write_and_reload(
        df.where(f"length(payload) >= {min_revisit_bytes}").drop("payload")
    )
    originals = page_metadata.groupBy("digest").agg(
        *named_exprs(
            original="min(struct(isnull(page_id), page_id, url, record_id))",
            pages="count(1)",
        )
    )
    revisits = write_and_reload(
        lookup_join(page_metadata, originals.where("pages > 1"), ["digest"], "inner")
        .where("NOT page_id <=> original.page_id")
        .selectExpr(
            *page_metadata.columns,
            "original.record_id AS original_id",
            "original.url AS original_url",
        )
    )
    join_keys = ["page_id", "digest"]
    flagged = join_annotations(
        df,
        revisits.selectExpr(*join_keys, "true AS is_revisit").distinct(),
        join_keys,
        revisits.count(),
    )
    responses = flagged.where("is_revisit IS NULL").drop("is_revisit")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    map_texts(
        records, partial(_write_file, target.uri(), date, gzip_level), "file string"
    ).count()
    target.create_text("_SUCCESS", "")


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` in ranges of ``range_bytes``, one row per record.

    Each row has the record's ``path`` and ``offset``, its ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``date``, ``stated_digest`` and ``page_id`` (null if the field is missing), and its raw ``payload``
    without the HTTP header. A truncated or corrupt file raises ``ValueError`` if ``strict`` is set;
    otherwise it is read up to the first invalid record.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files = listing.selectExpr("path", "length AS size").where("size > 0")
    num_partitions = get_shuffle_partitions(spark)
    ranges = files.selectExpr(
        "path", f"explode(sequence(0, size - 1, {range_bytes})) AS begin"
    )
    scan_ranges = partial(_find_candidates, range_bytes)
    candidates = ranges.repartition(num_partitions, "path", "begin").mapInArrow(
        scan_ranges, "path string, offset long, exit long"
    )

    max_file_size = files.selectExpr("max(size)").first()[0] or 1
    record_ranges = _resolve_range_starts(
        write_and_reload(candidates), most_ranges=-(-max_file_size // range_bytes)
    )
    if strict:
        end_offsets = lookup_join(
            files,
            record_ranges.groupBy("path").agg(*named_exprs(end="max(exit)")),
            ["path"],
        )
        if corrupt_file := end_offsets.where("NOT end <=> size").first():
            raise ValueError(
                f"{corrupt_file.path} has no whole record at offset {corrupt_file.end or 0}"
            )
    repartitioned = record_ranges.repartition(num_partitions, "path", "offset")
    records = repartitioned.mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that a revisit can refer to a record written by another task."""
    md5_hex = F.md5(F.concat_ws(" ", "digest", "page_id", "url"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_file(
    folder: str, date: str, gzip_level: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = iter_chunks(batches, "payload")
    if (first_chunk := next(chunks, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc" + (
        "" if gzip_level is None else ".gz"
    )
    with create_file(folder, filename) as stream:
        for chunk in chain([first_chunk], chunks):
            stream.write(
                b"".join(
                    format_record(*_build_record(page, date), gzip_level)
                    for page in chunk.to_pylist()
                )
            )
    yield pa.record_batch({"file": [filename]})


def _build_record(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    """Return the WARC header fields and content block for a page."""
    fields = {
        "WARC-Type": "revisit" if page["original_id"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if not page["original_id"]:
        block = _HTTP_HEADER % len(page["payload"]) + page["payload"]
        return fields | {"Content-Type": "application/http; msgtype=response"}, block
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": page["original_id"],
        "WARC-Refers-To-Target-URI": quote(page["original_url"], safe=_URI_PUNCTUATION),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, b""


def _find_candidates(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with its ``exit``: the first offset in its chain that is not a candidate in its range."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(row["path"]) as file:
            offsets, successors = ArchiveRange(
                file, row["begin"], row["begin"] + range_bytes
            ).candidates()
        has_local_successor = np.isin(successors, offsets)
        pointers = np.where(
            has_local_successor,
            np.searchsorted(offsets, successors),
            np.arange(len(offsets)),
        )
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        paths = pa.repeat(row["path"], len(offsets))
        yield pa.record_batch(
            {"path": paths, "offset": offsets, "exit": successors[pointers]}
        )


def _resolve_range_starts(candidates: DataFrame, most_ranges: int) -> DataFrame:
    """Return the first candidate in each range that is reachable from the start of the file, with its ``exit``.

    Each pointer-jumping iteration marks the targets of reached candidates, then doubles every jump distance.
    """
    join_keys = ["path", "offset"]
    entry_offsets = candidates.selectExpr(
        "path", "explode(array(0, exit)) AS offset"
    ).distinct()
    pointers = write_and_reload(
        candidates.join(entry_offsets, join_keys, "left_semi").selectExpr(
            "*", "exit AS jump", "offset = 0 AS reached"
        )
    )
    for _ in range((most_ranges - 1).bit_length()):
        reached_targets = pointers.where("reached").selectExpr(
            "path", "jump AS offset", "true AS arrived"
        )
        next_jumps = pointers.selectExpr("path", "offset AS jump", "jump AS next_jump")
        joined = lookup_join(
            lookup_join(pointers, reached_targets, join_keys),
            next_jumps,
            ["path", "jump"],
        )
        pointers = write_and_reload(
            joined.select(
                *join_keys,
                "exit",
                *named_exprs(
                    jump="next_jump", reached="reached OR arrived IS NOT NULL"
                ),
            )
        )
    return pointers.where("reached").select(*join_keys, "exit")


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(row["path"]) as file:
            for records in batched(
                ArchiveRange(file, row["offset"], row["exit"]).records(),
                _RECORDS_PER_BATCH,
            ):
                yield pa.RecordBatch.from_pylist(
                    [_record_to_row(row["path"], *record) for record in records],
                    _RECORD_SCHEMA,
                )


def _record_to_row(
    path: str, offset: int, fields: dict[str, str], payload: bytes
) -> dict:
    return {
        "path": path,
        "offset": offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "stated_digest": fields.get("warc-payload-digest"),
        "page_id": fields.get("page-id"),
        "payload": payload,
    }
