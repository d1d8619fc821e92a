"""Exact Jaccard self-join of word n-gram sets, as a blocked sparse matrix product.

With one row per document and one column per n-gram, the product of the incidence matrix with its transpose
gives all pairwise overlaps. Two rows are linked if their similarity is at least the threshold ``t``. A row of
size ``n`` can only link to a row that is missing at most ``n - ceil(t * n)`` of its columns, called its *slack*.
This bound determines which parts of the product are computed:

1. A row with more columns unique to it than its slack has no links. A leading fraction of the columns is
   enough to prune most documents this way, so full rows are only stored for the remaining candidates.
2. Identical rows are deduplicated, so exact duplicates add no further cost.
3. Prefix filtering: with columns ordered by ascending frequency, two linked rows overlap within their first
   ``slack + 1`` columns, their *prefixes*. This keeps common passages out of most prefixes.
4. Rows are partitioned into blocks of bounded size. Two blocks are multiplied only if their prefixes overlap,
   and only for the rows whose sizes allow a link.
5. Each product emits link counts and a spanning forest, never the full list of pairs.

When link counts are not needed, products within a large component are skipped once it is known to be connected.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.llm.frames import (
    DOC_KEY,
    with_doc_key,
    map_texts,
    restore_columns,
    get_shuffle_partitions,
    write_and_reload,
)
from afterbill.llm.incidence import (
    MAX_COLUMN_ID,
    Block,
    label_components,
    count_overlaps,
    build_shingle_block,
)
from afterbill.llm.words import iter_chunks
from afterbill.operators.components import connected_components
from afterbill.operators.joins import lookup_join, mark_matches

# Expected number of a row's entries in the leading columns, as a multiple of its slack.
_LEADING_COLUMNS_PER_SLACK = Fraction(5, 2)
# When sizing blocks, a long row counts as one row per this many columns.
_COLUMNS_PER_ROW = 512


def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    A-Z is lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words is
    a single shingle; a null text or one without words has no links. Shingles are compared by 63-bit hashes, and
    the result is otherwise exact. ``block_rows`` only affects task size. Adds these columns to ``docs``:

    - ``n_shingles``: the number of distinct shingles.
    - ``component_id``: the smallest id in the row's connected component, including its own; null if all are null.
    - ``n_links``: the number of other rows that it links to. Duplicate rows link to each other. Omitted unless
      ``count_links`` is set, because counting is quadratic in a large cluster of distinct near-duplicates.

    Long texts are not truncated. Other columns pass through unless their names collide with a result column.
    Empty input returns an empty result.
    """
    keyed_docs = with_doc_key(docs)
    classes = _compute_classes(
        keyed_docs, shingle_words, threshold, block_rows, count_links
    )
    result_columns = [
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    ]
    return restore_columns(
        lookup_join(keyed_docs, classes, DOC_KEY, match_nulls=True),
        docs,
        result_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per ``jaccard_classes`` cluster: the one with the smallest id, nulls last.

    Ties are broken by text hash, and arbitrarily among duplicate rows. Rows without words are always kept.
    All columns pass through, and empty input returns an empty result.
    """
    keyed_docs = with_doc_key(docs)
    linked_docs = _compute_classes(
        keyed_docs, shingle_words, threshold, block_rows, count_links=False
    ).where("n_links > 0")
    representatives = linked_docs.groupBy("component").agg(
        *named_exprs(first="min(struct(isnull(doc_id), doc_id, text_hash))")
    )
    keep_flags = lookup_join(
        linked_docs, representatives, ["component"], "inner"
    ).selectExpr(
        *DOC_KEY,
        "repeats",
        "doc_id <=> first.doc_id AND text_hash = first.text_hash AS stays",
    )
    keep_flags = write_and_reload(keep_flags.where("NOT stays OR repeats > 1"))
    flagged_docs = lookup_join(keyed_docs, keep_flags, DOC_KEY, match_nulls=True)
    deduplicated_docs = flagged_docs.where("stays IS NULL").unionByName(
        flagged_docs.where("stays").dropDuplicates(DOC_KEY)
    )
    return restore_columns(deduplicated_docs, docs, [])


def _compute_classes(
    rows: DataFrame,
    shingle_words: int,
    threshold: float,
    block_rows: int,
    count_links: bool,
) -> DataFrame:
    """Compute the result columns for each distinct document.

    Linked documents also get a row count (``repeats``) and a ``component`` label.
    If ``count_links`` is false, ``n_links`` only indicates whether the document has any links.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    last_leading_column = int(
        min(_LEADING_COLUMNS_PER_SLACK * (1 - similarity), 1) * MAX_COLUMN_ID
    )
    texts = rows.select(*DOC_KEY, "text")

    isolated_docs = write_and_reload(
        _find_isolated_docs(
            _build_incidence(texts, shingle_words, last_leading_column), similarity
        )
    )
    candidate_docs = lookup_join(
        texts, isolated_docs, DOC_KEY, "left_anti", match_nulls=True
    )
    members = write_and_reload(
        _build_incidence(candidate_docs, shingle_words, MAX_COLUMN_ID)
    )
    sets = write_and_reload(_deduplicate_sets(members))

    prefixes = write_and_reload(
        _build_prefix_index(sets, similarity, last_leading_column)
    )
    compute_links = partial(_multiply_blocks, sets, prefixes, similarity)
    blocks = write_and_reload(
        _assign_blocks(write_and_reload(_assign_blocking_keys(prefixes)), block_rows)
    )
    links = (
        compute_links(blocks)
        if count_links
        else _find_spanning_links(compute_links, blocks, block_rows)
    )
    singletons = isolated_docs.selectExpr(
        "*", "doc_id AS component_id", "0L AS n_links"
    )
    return write_and_reload(
        _label_members(members, sets, links).unionByName(
            singletons, allowMissingColumns=True
        )
    )


def _slack_expr(similarity: Fraction) -> str:
    return f"(n_shingles * {similarity.denominator - similarity.numerator} div {similarity.denominator})"


def _build_incidence(
    texts: DataFrame, shingle_words: int, last_column: int
) -> DataFrame:
    """Return each document's shingle count, its shingle hashes up to ``last_column`` (``grams``) and their ``digest``."""
    schema = (
        "doc_id long, text_hash long, n_shingles long, grams array<long>, digest binary"
    )
    return map_texts(
        texts, partial(_incidence_batches, shingle_words, last_column), schema
    )


def _incidence_batches(
    width: int, last_column: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        full_block = build_shingle_block(chunk["text"], width)
        block = full_block.up_to(last_column)
        digests = [
            xxhash.xxh3_128_digest(block.columns[start:end])
            for start, end in pairwise(block.offsets)
        ]
        result_columns = {
            "n_shingles": full_block.sizes,
            "grams": block.to_arrow(),
            "digest": digests,
        }
        yield pa.record_batch({name: chunk[name] for name in DOC_KEY} | result_columns)


def _find_isolated_docs(
    leading_incidence: DataFrame, similarity: Fraction
) -> DataFrame:
    """Find documents that cannot link to any other because they have more unshared shingles than their slack."""
    doc_columns = [*DOC_KEY, "n_shingles"]
    entries = leading_incidence.selectExpr(*doc_columns, "explode(grams) AS gram")
    gram_stats = entries.groupBy("gram").agg(
        *named_exprs(
            holders="count(1)", **{name: f"min({name})" for name in doc_columns}
        )
    )
    return (
        gram_stats.where("holders = 1")
        .groupBy(doc_columns)
        .count()
        .where(f"count > {_slack_expr(similarity)}")
        .select(doc_columns)
    )


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a unique ``node`` id."""
    aggregations = named_exprs(
        grams="first(grams)", copies="count(1)", first_id="min(doc_id)"
    )
    sets = (
        members.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(*aggregations)
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _build_prefix_index(
    sets: DataFrame, similarity: Fraction, last_leading_column: int
) -> DataFrame:
    """Return the prefix entries that may be shared with another row.

    ``rest`` is the number of entries in the row from the current one onward. Leading columns sort first, by
    frequency (``holders``), followed by the others. A prefix only includes non-leading columns when its row
    has too few leading ones.
    """
    slack = _slack_expr(similarity)
    candidate_grams = f"filter(grams, (gram, place) -> gram <= {last_leading_column} OR place <= {slack})"
    entries = sets.selectExpr(
        "node", "n_shingles", f"explode({candidate_grams}) AS gram"
    )
    shared_grams = (
        entries.where(f"gram <= {last_leading_column}")
        .groupBy("gram")
        .agg(*named_exprs(holders="count(1)"))
        .where("holders > 1")
    )
    window_spec = f"PARTITION BY node ORDER BY gram > {last_leading_column}, holders NULLS FIRST, gram"
    return (
        lookup_join(entries, shared_grams, ["gram"])
        .selectExpr("*", f"row_number() OVER ({window_spec}) - 1 AS place")
        .where(f"place <= {slack} AND (holders > 1 OR gram > {last_leading_column})")
        .selectExpr("node", "n_shingles", "gram", "n_shingles - place AS rest")
    )


def _assign_blocking_keys(prefixes: DataFrame) -> DataFrame:
    """Assign a blocking key (``home``) to each node whose prefix overlaps another.

    The key is the node's most frequent prefix shingle, which tends to group near-duplicates together.
    """
    gram_counts = (
        prefixes.groupBy("gram").agg(*named_exprs(crowd="count(1)")).where("crowd > 1")
    )
    aggregations = named_exprs(
        home="max(struct(crowd, gram)).gram",
        weight=f"greatest(max(n_shingles), {_COLUMNS_PER_ROW})",
    )
    return (
        lookup_join(prefixes, gram_counts, ["gram"], "inner")
        .groupBy("node")
        .agg(*aggregations)
    )


def _assign_blocks(blocking_keys: DataFrame, block_rows: int) -> DataFrame:
    """Salt each blocking key to spread its nodes evenly over as many ``slots`` as needed. Each ``slot`` is a block."""
    slot_counts = blocking_keys.groupBy("home").agg(
        *named_exprs(slots=f"ceil(sum(weight) / {block_rows * _COLUMNS_PER_ROW})")
    )
    return lookup_join(blocking_keys, slot_counts, ["home"]).selectExpr(
        "*", "pmod(xxhash64(home, slots, node), slots) AS slot"
    )


def _find_spanning_links(
    compute_links: Callable[..., DataFrame], blocks: DataFrame, block_rows: int
) -> DataFrame:
    """Find enough links to connect every component.

    Multiplying against the first slot of each blocking key takes linear work and connects nearly all of a
    large cluster. Each large component found this way is then reassigned to its own negative blocking key.
    The remaining products are computed for all block pairs except those within the same negative key.
    """
    links = compute_links(blocks, first_slots_only=True)
    remaining_nodes = blocks.where("slot > 0")
    if remaining_nodes.isEmpty():
        return links
    remaining_nodes = write_and_reload(
        lookup_join(remaining_nodes, _find_components(links), ["node"])
    )
    large_components = (
        remaining_nodes.groupBy("component")
        .count()
        .where(f"count > {block_rows}")
        .select("component")
    )
    rekeyed_nodes = mark_matches(remaining_nodes, large_components, "moves").selectExpr(
        "node", "if(moves, -1 - component, home) AS home", "weight"
    )
    return links.union(compute_links(_assign_blocks(rekeyed_nodes, block_rows)))


def _multiply_blocks(
    sets: DataFrame,
    prefixes: DataFrame,
    similarity: Fraction,
    blocks: DataFrame,
    first_slots_only: bool = False,
) -> DataFrame:
    """Replicate each node's row to its candidate block pairs, and multiply each pair."""
    pairs = _candidate_block_pairs(
        write_and_reload(lookup_join(prefixes, blocks, ["node"], "inner")),
        similarity,
        first_slots_only,
    )
    return write_and_reload(
        lookup_join(pairs, sets.select("node", "copies", "grams"), ["node"], "inner")
        .repartition(get_shuffle_partitions(sets.sparkSession), "pair")
        .groupBy("pair")
        .applyInArrow(
            lambda pair: _multiply(pair, similarity), "node long, root long, links long"
        )
    )


def _candidate_block_pairs(
    blocked_prefixes: DataFrame, similarity: Fraction, first_slots_only: bool
) -> DataFrame:
    """Return each node with its ``block`` and every block ``pair`` in which it may have a link.

    Sets of sizes ``m`` and ``n`` need an overlap of at least ``(m + n) * t / (1 + t)``, and their overlap cannot
    exceed the number of entries in either set from their first common column onward (positional filtering).
    """
    gram_stats = blocked_prefixes.groupBy(
        "gram", *named_exprs(other_home="home", other_slots="slots")
    ).agg(
        *named_exprs(
            holders="count(1)", least_size="min(n_shingles)", most_rest="max(rest)"
        )
    )
    numerator, denominator = similarity.as_integer_ratio()
    last_slot = (
        "if(slot = 0, other_slots - 1, 0)" if first_slots_only else "other_slots - 1"
    )
    return (
        lookup_join(blocked_prefixes, gram_stats, ["gram"], "inner")
        .where("home != other_home OR (holders > 1 AND home >= 0)")
        .where(
            f"least(rest, most_rest) * {denominator + numerator} >= (n_shingles + least_size) * {numerator}"
        )
        .select(
            "node",
            "other_home",
            *named_exprs(block="xxhash64(home, slot)", last_slot=last_slot),
        )
        .distinct()
        .selectExpr("*", "explode(sequence(0, last_slot)) AS other_slot")
        .withColumn("other", F.xxhash64("other_home", "other_slot"))
        .selectExpr(
            "node",
            "block",
            "struct(least(block, other) AS low, greatest(block, other) AS high) AS pair",
        )
    )


def _multiply(rows: pa.Table, similarity: Fraction) -> pa.Table:
    """Multiply one block pair, and return each linked node with its number of ``links`` and local component ``root``."""
    left_id, right_id = rows["pair"][0].as_py().values()
    block_ids = rows["block"].to_numpy()
    left_indices = np.flatnonzero(block_ids == left_id)
    right_indices = np.flatnonzero(block_ids == right_id)
    left, right = (
        Block.from_arrow(pc.take(rows["grams"], indices))
        for indices in (left_indices, right_indices)
    )
    numerator, denominator = similarity.as_integer_ratio()
    is_linked = (
        count_overlaps(left, right) * (denominator + numerator)
        >= np.add.outer(left.sizes, right.sizes) * numerator
    )
    a, b = np.nonzero(np.triu(is_linked, 1) if left_id == right_id else is_linked)
    a, b = left_indices[a], right_indices[b]

    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    roots = nodes[label_components(a, b, len(nodes))]
    return pa.table(
        {
            "node": nodes[link_counts > 0],
            "root": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("node AS a", "root AS b"))


def _label_members(members: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Join component labels and link counts from the deduplicated sets back to their documents."""
    link_counts = links.groupBy("node").agg(*named_exprs(links="sum(links)"))
    labeled_sets = lookup_join(
        lookup_join(sets.drop("grams"), _find_components(links), ["node"]),
        link_counts,
        ["node"],
    ).selectExpr(
        "digest",
        "first_id",
        "coalesce(component, node) AS component",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    component_ids = labeled_sets.groupBy("component").agg(
        *named_exprs(component_id="min(first_id)")
    )
    distinct_docs = members.groupBy(*DOC_KEY, "n_shingles", "digest").agg(
        *named_exprs(repeats="count(1)")
    )
    return lookup_join(
        distinct_docs,
        lookup_join(labeled_sets, component_ids, ["component"]),
        ["digest"],
    ).select(
        *DOC_KEY,
        "n_shingles",
        "repeats",
        "component",
        *named_exprs(
            component_id="coalesce(component_id, doc_id)",
            n_links="coalesce(n_links, 0)",
        ),
    )
