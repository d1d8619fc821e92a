"""Deduplicate runs of lines by winnowing over line hashes. Runs entirely in the JVM.

1. A *window* is the shortest span from a given line that meets the length threshold. Its *fingerprint* is
   the line with the minimum hash. Every qualifying run contains a full window, so all of its occurrences
   are guaranteed to have a fingerprint on the same line.
2. The positions of repeated fingerprints are joined back to their documents.
3. Each match is extended in both directions to the short qualifying spans that contain it. Duplicate spans
   are found by grouping on their hashes, so a line shared by a million documents needs no pairwise join.
4. All but the first occurrence of each span are removed. Overlapping spans cover runs of any length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.llm.frames import (
    DOC_KEY,
    WORD_PATTERN,
    join_annotations,
    with_doc_key,
    with_columns_evaluated_once,
    restore_columns,
    write_and_reload,
)
from afterbill.operators.joins import lookup_join

_WHITE_SPACE = r"' \t\r\u000B\u000C'"
# Corpus order: by id with null ids last, then by position.
_CORPUS_POSITION = "struct(isnull(doc_id) AS no_id, doc_id, text_hash, first_line)"


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove runs of lines that duplicate a run starting earlier in the corpus.

    A run qualifies with at least ``min_lines`` lines or ``min_words`` words, so a long paragraph does and a
    short heading does not. Lines are split on line feeds, trimmed, and compared by 128-bit hash. Blank lines
    are ignored when measuring and matching runs, and are removed only if they fall inside a removed run.

    The first occurrence is kept, ordered by document id (nulls last), text hash, then start line. Rows with
    the same id and text are treated as one document and are not deduplicated against each other.
    Returns ``docs`` with ``n_lines_removed`` and the deduplicated ``text``, which may become empty.
    Null texts stay null, and long texts are not truncated.

    Other columns pass through unless they share a name with an output column. Empty input gives empty output.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run needs at least one line and one word")
    keyed_docs = with_doc_key(docs)
    winnowed = write_and_reload(_winnow(keyed_docs, min_lines, min_words))
    spans = write_and_reload(
        _extend_matches(_find_repeated_fingerprints(winnowed), min_lines, min_words)
    )
    first_occurrences = spans.groupBy("hash", "check").agg(
        *named_exprs(first=f"min({_CORPUS_POSITION})", copies="count(1)")
    )
    duplicate_spans = lookup_join(
        spans, first_occurrences.where("copies > 1"), ["hash", "check"], "inner"
    ).where(f"{_CORPUS_POSITION} > first")
    duplicate_lines = write_and_reload(
        duplicate_spans.selectExpr(
            *DOC_KEY, "explode(sequence(first_line, last_line)) AS line"
        ).distinct()
    )

    duplicates_by_doc = duplicate_lines.groupBy(DOC_KEY).agg(
        *named_exprs(doomed="collect_list(line)")
    )
    annotated = join_annotations(
        keyed_docs, duplicates_by_doc, DOC_KEY, duplicate_lines.count()
    )
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), doomed), line -> lines[line])"
    deduplicated = with_columns_evaluated_once(
        annotated, lines=r"if(doomed IS NULL, NULL, split(text, '\n'))"
    ).withColumns(
        {
            "text": F.expr(
                rf"if(doomed IS NULL, text, array_join({remaining_lines}, '\n'))"
            ),
            "n_lines_removed": F.expr("bigint(coalesce(array_size(doomed), 0))"),
        }
    )
    return restore_columns(deduplicated, docs, ["n_lines_removed"])


def _winnow(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return each document's hashed non-blank ``lines``, and its ``fingerprints`` as indices into them."""
    trimmed = rf"transform(split(coalesce(text, ''), '\n'), line -> btrim(line, {_WHITE_SPACE}))"
    line_struct = (
        "struct(number AS number, xxhash64(line) AS hash, xxhash64(1, line) AS check,"
        f" regexp_count(line, {WORD_PATTERN}) AS words)"
    )
    lines = f"filter(transform({trimmed}, (line, number) -> {line_struct}), line -> line.words > 0)"
    is_qualifying = _is_qualifying_run("start", "length", min_lines, min_words)
    window_length = (
        f"array_min(filter(sequence(1, {min_lines}), length -> {is_qualifying}))"
    )
    window_min = f"array_min(transform(slice(lines, start + 1, {window_length}), (it, n) -> struct(it.hash, start + n AS place)))"
    fingerprints = f"array_distinct(array_compact(transform(lines, (line, start) -> {window_min}.place)))"
    return with_columns_evaluated_once(docs, lines=lines).selectExpr(
        *DOC_KEY, "lines", f"{fingerprints} AS fingerprints"
    )


def _find_repeated_fingerprints(winnowed: DataFrame) -> DataFrame:
    """Return documents that have repeated fingerprints, with those fingerprints' indices in ``matches``."""
    fingerprint = "struct(place AS place, lines[place].hash AS hash)"
    positions = winnowed.selectExpr(
        *DOC_KEY, f"inline(transform(fingerprints, place -> {fingerprint}))"
    )
    repeated_hashes = (
        positions.groupBy("hash").count().where("count > 1").select("hash")
    )
    matches = (
        lookup_join(positions, repeated_hashes, ["hash"], "inner")
        .groupBy(DOC_KEY)
        .agg(*named_exprs(matches="collect_set(place)"))
    )
    return lookup_join(
        winnowed.drop("fingerprints"), matches, DOC_KEY, "inner", match_nulls=True
    )


def _extend_matches(matched: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return all qualifying spans around each match, up to ``min_lines`` lines (or two, to bridge blank lines)."""
    max_length = max(min_lines, 2)
    # Encode each span as a single integer, because array_distinct takes quadratic time on structs.
    code_offsets = [
        length - 1 - lookback * max_length
        for length in range(1, max_length + 1)
        for lookback in range(length)
    ]
    candidate_codes = ", ".join(
        f"place * {max_length}L + {offset}" for offset in code_offsets
    )
    span_codes = f"filter(array_distinct(flatten(transform(matches, place -> array({candidate_codes})))), code -> code >= 0)"
    decoded_span = f"struct(int(code div {max_length}) AS start, int(code % {max_length}) + 1 AS length)"
    is_qualifying = _is_qualifying_run("it.start", "it.length", min_lines, min_words)
    qualifying_spans = f"filter(transform({span_codes}, code -> {decoded_span}), it -> {is_qualifying})"
    span_lines = (
        f"transform({qualifying_spans}, it -> slice(lines, it.start + 1, it.length))"
    )
    span_struct = (
        "struct(xxhash64(run.hash) AS hash, xxhash64(run.check) AS check,"
        " run[0].number AS first_line, element_at(run, -1).number AS last_line)"
    )
    return matched.selectExpr(
        *DOC_KEY, f"inline(transform({span_lines}, run -> {span_struct}))"
    )


def _is_qualifying_run(start: str, length: str, min_lines: int, min_words: int) -> str:
    """Build a SQL predicate that checks a span of ``lines`` is in bounds and meets the line or word threshold."""
    word_count = f"aggregate(slice(lines, {start} + 1, {length}), 0L, (total, each) -> total + each.words)"
    return f"{start} + {length} <= size(lines) AND ({length} >= {min_lines} OR {word_count} >= {min_words})"
