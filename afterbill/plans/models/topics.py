"""Extract recurring root-cause topics from the free text of late entries."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.functions.times import DAY_SECONDS
from afterbill.operators.components import connected_components
from afterbill.operators.joins import lookup_join
from afterbill.plans.audit.flags import get_classified_flags
from afterbill.plans.audit.overrides import late_overrides
from afterbill.plans.models.training import SCORE_DIGITS
from afterbill.sources.tables import Source, Tables, open_tables
from afterbill.storage.scratch import materialize

_TERMS_PER_TOPIC = 5
# A root-cause keyword must raise a category's share at least this fraction of the way from its baseline to 100%,
# with a G-test statistic high enough to be significant.
_MIN_SPECIFICITY = 0.5
_MIN_EVIDENCE = 6.0
# Merge two anchors into one topic if at least this share of one's occurrences is in entries anchored by the other.
_MIN_SHARED = 1 / 3


def _count_normalized_texts(tables: Tables) -> DataFrame:
    """Count late entries by kind, stated reason and ``wording`` (lowercased words, without URLs or digits)."""
    overrides = late_overrides(tables).selectExpr(
        "'override' AS kind",
        "lower(trim(reason)) AS reason",
        "comment AS text",
        "late_seconds",
    )
    flags = (
        get_classified_flags(tables)
        .where("status = 'late'")
        .selectExpr("'flag'", "NULL", "description", "late_seconds")
    )
    tokens = r"regexp_extract_all(lower(regexp_replace(coalesce(text, ''), r'https?://\S+', ' ')), r'\p{L}+', 0)"
    text_counts = (
        overrides.union(flags)
        .groupBy("kind", "reason", *named_exprs(wording=f"array_join({tokens}, ' ')"))
        .agg(*named_exprs(entries="count(1)", late_seconds="sum(double(late_seconds))"))
        .withColumn(
            "all_words", F.expr("array_distinct(array_remove(split(wording, ' '), ''))")
        )
        # Identify each text by its hash so that exploding the words does not copy a long comment to every row.
        .withColumn(
            "wording_id", F.expr("unhex(sha1(to_json(struct(kind, reason, wording))))")
        )
    )
    return (
        StopWordsRemover(inputCol="all_words", outputCol="words")
        .transform(text_counts)
        .drop("all_words")
    )


def _compute_word_weights(texts: DataFrame, min_entries: int) -> DataFrame:
    """Return recurring root-cause keywords, each with its associated ``category`` and ``weight``.

    Greetings and sign-offs occur at similar rates across stated reasons; root-cause keywords do not. Reasons
    are compared among overrides only, to control for the writing style of override authors. Flags have no
    reason, so they form a single category that is compared with all entries.
    """
    scope_structs = "struct('reasons' AS scope, reason AS category), struct('kinds' AS scope, kind AS category)"
    scoped = texts.selectExpr(
        f"inline(array({scope_structs}))", "words", "entries"
    ).dropna(subset="category")
    baseline = _compute_category_shares(scoped, "scope").selectExpr(
        "scope", "category", "share AS usual"
    )
    observed = _compute_category_shares(
        scoped.selectExpr("*", "explode(words) AS word"), "word", "scope"
    )
    kl_divergence = "share * ln(share / usual) + zeroifnull((1 - share) * ln((1 - share) / (1 - usual)))"
    score_exprs = named_exprs(
        evidence=f"round(2 * uses * ({kl_divergence}), {SCORE_DIGITS})",
        specificity=f"round((share - usual) / (1 - usual), {SCORE_DIGITS})",
    )
    return (
        lookup_join(
            observed,
            baseline.where("usual < 1 AND (scope = 'reasons' OR category = 'flag')"),
            ["scope", "category"],
        )
        .select("*", *score_exprs)
        .where(
            f"uses >= {min_entries} AND specificity >= {_MIN_SPECIFICITY} AND evidence >= {_MIN_EVIDENCE}"
        )
        .groupBy("word")
        .agg(
            *named_exprs(best="max(struct(evidence AS weight, category, specificity))")
        )
        .select("word", "best.*")
    )


def _compute_category_shares(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's total entry count (``uses``) and each category's ``share`` of it."""
    total = f"sum(entries) OVER (PARTITION BY {', '.join(group_cols)})"
    category_counts = df.groupBy(*group_cols, "category").agg(
        *named_exprs(entries="sum(entries)")
    )
    return category_counts.selectExpr(
        *group_cols, "category", f"{total} AS uses", f"entries / {total} AS share"
    )


def _assign_topics(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Assign a ``topic`` to each text containing a keyword, along with the ``specificity`` of the topic label."""
    tokens = texts.selectExpr("wording_id", "kind", "entries", "explode(words) AS word")
    tokens = materialize(
        lookup_join(tokens, weights, ["word"], "inner").where(
            "kind = 'flag' OR category != 'flag'"
        )
    )
    text_anchors = tokens.groupBy("wording_id").agg(
        *named_exprs(anchor="max(struct(weight, word, category, specificity))")
    )
    anchors = materialize(text_anchors.select("anchor.*").distinct())

    cooccurrences = (
        lookup_join(tokens, anchors.select("word"), ["word"], "left_semi")
        .join(text_anchors, "wording_id")
        .groupBy("word", "category", "anchor")
        .agg(*named_exprs(shared="sum(entries)"))
        .selectExpr("*", "shared / sum(shared) OVER (PARTITION BY word) AS share")
        .where(f"share >= {_MIN_SHARED}D AND category = anchor.category")
    )
    components = connected_components(
        cooccurrences.selectExpr("word AS a", "anchor.word AS b")
    ).toDF("word", "component")
    clusters = lookup_join(anchors, components, ["word"]).withColumn(
        "component", F.coalesce("component", "word")
    )
    labels = clusters.groupBy("component").agg(
        *named_exprs(name="max(struct(weight, word AS topic, specificity))")
    )
    labelled_anchors = lookup_join(
        clusters.select("word", "component"), labels, ["component"]
    )
    topics = lookup_join(
        text_anchors.select("wording_id", "anchor.word"), labelled_anchors, ["word"]
    )
    return topics.select("wording_id", "name.topic", "name.specificity")


def _top_terms_per_topic(assignments: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each topic's top keywords, ranked by frequency times weight."""
    word_counts = (
        assignments.selectExpr("topic", "explode(words) AS word", "entries")
        .groupBy("topic", "word")
        .agg(*named_exprs(uses="sum(entries)"))
    )
    return (
        lookup_join(word_counts, weights, ["word"], "inner")
        .selectExpr(
            "topic",
            "word",
            "row_number() OVER (PARTITION BY topic ORDER BY uses * weight DESC, word) AS place",
        )
        .where(f"place <= {_TERMS_PER_TOPIC}")
        .groupBy("topic")
        .agg(*named_exprs(terms="listagg(word, ' ') WITHIN GROUP (ORDER BY place)"))
    )


def late_comment_topics(
    spark: SparkSession, source: Source, *, min_entries: int = 3
) -> DataFrame:
    """Discover recurring root causes in the comments of late overrides and the descriptions of late flags.

    A keyword appears in at least ``min_entries`` entries and is associated with one stated reason, or with flags.
    An entry's highest-weighted keyword is its anchor. Anchors in the same category that often co-occur form one
    topic, labelled by the highest-weighted anchor. The topic count is data-driven and the result is deterministic.

    Each row has a topic's top ``terms``, the ``specificity`` of its label (1 if only one category uses it),
    its counts, its ``share`` of all late entries, its mean lateness and its most frequent text as ``example``.
    Entries with only boilerplate or rare words go to the null topic, so every entry is counted exactly once.
    """
    texts = materialize(_count_normalized_texts(open_tables(spark, source)))
    texts = texts.withColumn(
        "all_entries", F.lit(texts.selectExpr("sum(entries)").first()[0] or 0)
    )
    weights = materialize(_compute_word_weights(texts, min_entries))
    assignments = materialize(
        texts.join(_assign_topics(texts, weights), "wording_id", "left")
    )
    summary = assignments.groupBy("topic", "specificity").agg(
        *named_exprs(
            entries="sum(entries)",
            overrides="sum(if(kind = 'override', entries, 0))",
            flags="sum(if(kind = 'flag', entries, 0))",
            share="sum(entries) / max(all_entries)",
            mean_late_days=f"sum(late_seconds) / sum(entries) / {DAY_SECONDS}",
            example="nullif(max(struct(entries, wording)).wording, '')",
        )
    )
    return summary.join(
        _top_terms_per_topic(assignments, weights), "topic", "left"
    ).select("topic", "terms", *summary.columns[1:])
