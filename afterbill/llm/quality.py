"""Quality filtering by count-based heuristics and similarity to trusted text. Runs entirely in the JVM.

Token unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
fitted to the trusted documents and another to the whole corpus. A document's score is their mean log ratio
over its n-grams. Clean text scores near 0, and text unlike the trusted set scores far lower.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from afterbill.functions.expressions import named_exprs
from afterbill.llm.frames import (
    WORD_PATTERN,
    join_annotations,
    with_doc_key,
    with_columns_evaluated_once,
    restore_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# A token is a run of ASCII punctuation, or a run of other non-whitespace characters.
_TOKEN_PATTERN = r"r'[^\s\p{Punct}]+|\p{Punct}+'"
# Fixed-point unit in nats. Log ratios are stored as integer multiples of it so that their sums are exact.
_LOG_RATIO_UNIT = 1e-4


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 20
    # Maximum percentage of words covered by n-grams of ``repeat_window`` words that repeat within the text.
    max_repeat_percent: int = 30
    repeat_window: int = 8
    # In nats per n-gram: at -0.2 an n-gram is 22% more likely under the corpus model than the trusted model.
    min_log_ratio: float = -0.2


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = 1 << 15, prior: float = 2.0
) -> list[int]:
    """Estimate the log ratio of each bucket's probability in the ``trusted`` documents to that in all ``docs``.

    ``trusted`` lists documents by ``doc_id``; duplicate, null and unmatched ids are ignored. Every n-gram of
    every row is counted, and one row per bucket is collected. Both multinomials are smoothed toward uniform
    with the same weight, equal to ``prior`` trusted n-grams per bucket. Log ratios therefore shrink toward 0
    with less trusted text, and are all 0 with none. Corpus counts are leave-one-out: subtracting 1 per bucket
    excludes the scored document's own occurrence, which would otherwise penalize every rare word.
    """
    trusted_flags = (
        trusted.selectExpr("bigint(doc_id) AS doc_id", "true AS is_trusted")
        .dropna()
        .distinct()
    )
    annotated = join_annotations(
        with_doc_key(docs).select("doc_id", "text"),
        trusted_flags,
        ["doc_id"],
        trusted.count(),
    )
    counts = (
        _with_features(annotated, buckets)
        # With a plain explode, the optimizer would add a size filter that evaluates the features a second time.
        .selectExpr("is_trusted", "explode_outer(features) AS bucket")
        .where("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(*named_exprs(raw="count(1)", target="count(is_trusted)"))
        .collect()
    )
    trusted_fraction = sum(row.target for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0] * buckets
    for bucket, corpus_count, trusted_count in counts:
        log_ratios[bucket] = round(
            math.log(
                (trusted_count + prior)
                / ((corpus_count - 1) * trusted_fraction + prior)
            )
            / _LOG_RATIO_UNIT
        )
    return log_ratios


def judge_quality(
    docs: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a score based on ``fit_log_ratios`` and pass/fail flags, without a shuffle.

    - ``n_words``, ``word_chars``: the number of words (split on ASCII whitespace) and their total code points.
    - ``n_symbols``: the number of characters matching ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by repeated n-grams, including the first occurrence.
    - ``base_failed``: whether the document has too few words or too many repeated words.
    - ``log_ratio``: the mean log ratio over its n-grams, or 0 if there are none.
    - ``kept``: whether it passes the count-based checks and meets the score threshold.

    A null or empty text has all-zero counts, so it fails the minimum word count. Rows are evaluated
    independently, regardless of ids or duplicates. Long texts are not truncated. Other columns pass through
    unless they share a name with an output column. Empty input gives empty output.
    """
    ngram_size = rules.repeat_window
    scored = with_columns_evaluated_once(
        _with_features(with_doc_key(docs), len(log_ratios)),
        log_ratio=_mean_log_ratio(log_ratios),
        words=f"regexp_extract_all(coalesce(text, ''), {WORD_PATTERN}, 0)",
        n_repeat_words=f"if({_may_have_repeated_ngrams(ngram_size)}, {_count_repeated_words(ngram_size)}, 0L)",
    )
    lines = (
        f"filter(split(coalesce(text, ''), '\\n'), line -> line RLIKE {WORD_PATTERN})"
    )
    metrics_df = scored.select(
        "*",
        *named_exprs(
            n_words="bigint(size(words))",
            word_chars="bigint(length(array_join(words, '')))",
            n_symbols="bigint(regexp_count(coalesce(text, ''), '[#*$%&|<>]'))",
            n_dup_lines=_let(
                "lines", lines, "bigint(size(lines) - size(array_distinct(lines)))"
            ),
        ),
    )
    failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    flag_columns = named_exprs(
        base_failed=failed,
        kept=f"NOT ({failed}) AND log_ratio >= {rules.min_log_ratio}",
    )
    return restore_columns(
        metrics_df.select("*", *flag_columns),
        docs,
        [*COUNT_COLUMNS, "base_failed", "kept", "log_ratio"],
    )


def _with_features(docs: DataFrame, buckets: int) -> DataFrame:
    """Add a ``features`` column with the hash bucket of each token unigram and bigram."""
    tokens = f"transform(regexp_extract_all(coalesce(text, ''), {_TOKEN_PATTERN}, 0), token -> hash(token))"
    unigrams = f"transform(tokens, token -> pmod(token, {buckets}))"
    bigrams = f"transform(tokens, (token, place) -> pmod(hash(get(tokens, place - 1), token), {buckets}))"
    return with_columns_evaluated_once(docs, tokens=tokens).selectExpr(
        "*", f"concat({unigrams}, {bigrams}) AS features"
    )


def _mean_log_ratio(log_ratios: list[int]) -> str:
    # A single string literal is constant-folded once; an array of literals would slow down every optimizer rule.
    lookup_table = f"CAST(split('{','.join(map(str, log_ratios))}', ',') AS array<int>)"
    total = (
        f"aggregate(features, 0L, (total, bucket) -> total + {lookup_table}[bucket])"
    )
    return f"{total} / greatest(2 * size(tokens), 1) * {_LOG_RATIO_UNIT}D"


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _may_have_repeated_ngrams(ngram_size: int) -> str:
    """Build a SQL predicate that checks for duplicate n-gram hashes. Most texts have none and can skip the sort.

    Each pass combines the hashes of two shorter n-grams into one covering up to twice as many words.
    """
    hashes = "transform(words, word -> xxhash64(word))"
    hashed_size = 1
    while step := min(hashed_size, ngram_size - hashed_size):
        hashes = _let(
            "hashes",
            hashes,
            f"transform(hashes, (hash, n) -> xxhash64(hash, get(hashes, n + {step})))",
        )
        hashed_size += step
    return f"size(array_distinct({hashes})) < size(words)"


def _count_repeated_words(ngram_size: int) -> str:
    """Build a SQL expression that sorts the n-grams, finds adjacent duplicates and counts the words they cover."""
    ngram = f"struct(array_join(slice(words, start, {ngram_size}), ' ') AS phrase, start AS start)"
    sorted_ngrams = f"sort_array(transform(sequence(1, size(words) - {ngram_size - 1}), start -> {ngram}))"
    duplicates = "filter(windows, (it, n) -> it.phrase IN (get(windows, n - 1).phrase, get(windows, n + 1).phrase))"
    starts = f"sort_array({_let('windows', sorted_ngrams, duplicates)}.start)"
    increments = _let(
        "starts",
        starts,
        f"transform(starts, (start, n) -> least({ngram_size}, start - get(starts, n - 1)))",
    )
    return f"aggregate({increments}, 0L, (total, gain) -> total + gain)"
