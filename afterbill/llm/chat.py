"""Convert chat logs to training text by replaying events into final messages and rendering them with a loss mask.

Everything runs in the JVM. The log is partitioned by conversation once, and every later step reuses that shuffle.
To handle skew, oversized conversations go through the same steps separately, partitioned by message and slice.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbill.functions.expressions import named_exprs
from afterbill.llm.frames import join_annotations, write_and_reload
from afterbill.operators.joins import lookup_join
from afterbill.operators.sequences import (
    Sequences,
    position,
    preceding,
    running_max,
    running_sum,
)

# Conversations above this size are oversized (``huge``). Row size is estimated as text bytes plus ``_ROW_BYTES``.
MAX_WHOLE_BYTES = 1 << 20
_ROW_BYTES = 64

_MESSAGE_KEY = ["conv_id", "message_id"]
_MAX_SEQ = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``role_start``, the role, ``role_end``, the text and ``turn_end``.

    These delimiters and the ``reserved`` strings are special tokens. Within a role or text, a special token is
    escaped by inserting a backslash after its first character, even if it already has backslashes there.
    Other text is unchanged. For escaping to be reversible, no token may be a prefix of another or contain
    any token's first character after its own first position.
    """

    role_start: str = "[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        tokens = self._controls
        forbidden_chars = {token[:1] for token in tokens} | {"\\"}
        for i, token in enumerate(tokens):
            is_prefix = any(
                other.startswith(token) for other in tokens[:i] + tokens[i + 1 :]
            )
            if (
                len(token) < 2
                or token[0] == "\\"
                or forbidden_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"the control string {token!r} cannot be escaped reversibly"
                )

    def escape(self, text: Column | str) -> Column:
        return F.regexp_replace(text, self._first_characters(r"\\*"), r"$1\\")

    def unescape(self, text: Column | str) -> Column:
        return F.regexp_replace(text, self._first_characters(r"\\+") + r"\\", "$1")

    @property
    def _controls(self) -> list[str]:
        return [self.role_start, self.role_end, self.turn_end, *self.reserved]

    def _first_characters(self, backslashes: str) -> str:
        return (
            "("
            + "|".join(
                f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
                for c in self._controls
            )
            + ")"
        )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay a log of ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text`` in ``seq`` order.

    - ``message`` and ``edit`` set a message's text, and ``delta`` appends to it.
    - ``regenerate`` also sets the text, and discards messages created between that message and this event.
    - ``delete`` removes the message unless a later event sets its text again.

    Returns the final messages as ``conv_id``, ``turn`` (zero-based, ordered by first event), ``role`` (the latest
    non-null value) and ``text``. Null text is treated as empty and a null ``seq`` sorts last. A null conversation
    or message id is a regular key. Unknown event kinds and extra columns are ignored, and duplicate events are
    applied once. At equal ``seq``, deltas are applied last, and remaining ties are broken by kind and text.
    Text is never truncated. An empty log or a conversation with no final messages produces no rows.
    """
    return _apply_by_conversation(_filter_known_events(events), _replay_log)


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_chars: int = 1 << 17,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part`` and ``formatted`` text.

    Each conversation produces one row unless it is longer than ``part_chars``. In that case, each whole turn
    goes to part ``start_offset // part_chars``, so a row exceeds the limit by at most one turn.
    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each ``trained_role`` text.

    Every row is a turn, including duplicates. A null role or text is treated as empty, a null turn sorts last,
    and ties are broken by content hash. Null ids form one conversation. Extra columns are ignored, and empty
    input produces no rows.
    """
    turns_df = messages.select("conv_id", "turn", "role", "text")
    return _apply_by_conversation(
        turns_df, partial(_render_messages, template, trained_role, part_chars)
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_chars: int = 1 << 17,
) -> DataFrame:
    """Apply ``replay_events`` and then ``render_conversations``, shuffling the text only once.

    Nulls, duplicates and other edge cases are handled as in those functions.
    """
    render = partial(_render_messages, template, trained_role, part_chars)
    return _apply_by_conversation(
        _filter_known_events(events),
        lambda log, huge: render(_replay_log(log, huge), huge),
    )


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse rendered text back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(
            F.substr(turn, F.lit(len(template.role_start) + 1)),
            re.escape(template.role_end),
        )
        return F.struct(
            template.unescape(fields[0]).alias("role"),
            template.unescape(fields[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(template.turn_end)), ""), parse_turn
    )


def extract_masked_texts(
    formatted: Column | str,
    loss_spans: Column | str,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Extract and unescape the text covered by each span of a loss mask."""
    return F.transform(
        loss_spans,
        lambda span: template.unescape(
            F.substr(formatted, span.start + 1, span.length)
        ),
    )


def _filter_known_events(events: DataFrame) -> DataFrame:
    return events.where(
        "kind IN ('message', 'edit', 'delta', 'regenerate', 'delete')"
    ).selectExpr(
        *_MESSAGE_KEY,
        f"coalesce(bigint(seq), {_MAX_SEQ}) AS seq",
        "kind",
        "role",
        "coalesce(text, '') AS text",
    )


def _apply_by_conversation(
    df: DataFrame, transform: Callable[..., DataFrame]
) -> DataFrame:
    """Apply ``transform`` to regular conversations (partitioned by ``conv_id``) and oversized ones separately."""
    sizes_df = df.groupBy("conv_id").agg(
        *named_exprs(size=f"sum(coalesce(octet_length(text), 0L) + {_ROW_BYTES})")
    )
    oversized_df = write_and_reload(
        sizes_df.where(f"size > {MAX_WHOLE_BYTES}").selectExpr(
            "conv_id", "true AS is_huge"
        )
    )
    n_oversized = oversized_df.count()
    flagged_df = join_annotations(df, oversized_df, ["conv_id"], n_oversized)
    result_df = transform(
        flagged_df.where("is_huge IS NULL").repartition("conv_id"), huge=False
    )
    return (
        result_df.unionByName(transform(flagged_df.where("is_huge"), huge=True))
        if n_oversized
        else result_df
    )


def _build_sequences(df: DataFrame, order: list[str], huge: bool) -> Sequences:
    if not huge:
        return Sequences.of_small_keys(df, ["conv_id"], order)
    # Add a unique row id as a tiebreaker so that even a large group of duplicates can be split into slices.
    indexed_df = write_and_reload(
        df.withColumn("copy", F.monotonically_increasing_id())
    )
    return Sequences.of(indexed_df, ["conv_id"], [*order, "copy"])


def _replay_log(log: DataFrame, huge: bool) -> DataFrame:
    agg_exprs = named_exprs(
        opened="min(seq)",
        role="max(if(role IS NULL, NULL, struct(seq, role))).role",
        regenerated="max(if(kind = 'regenerate', seq, NULL))",
        last_set="max(if(kind = 'delta', NULL, struct(seq, kind, text)))",
        deltas="sort_array(collect_set(if(kind = 'delta' AND text != '', struct(seq, text), NULL)))",
    )
    deltas_expr = (
        "filter(deltas, delta -> last_set IS NULL OR delta.seq >= last_set.seq).text"
    )
    final_cols = named_exprs(
        deleted="last_set.kind <=> 'delete'",
        text=f"concat_ws('', last_set.text, {deltas_expr})",
    )
    messages_df = (
        (_clear_superseded_events(log) if huge else log)
        .groupBy(_MESSAGE_KEY)
        .agg(*agg_exprs)
    )
    return (
        _build_sequences(
            messages_df.select(
                *_MESSAGE_KEY, "opened", "regenerated", "role", *final_cols
            ),
            ["opened", "message_id"],
            huge,
        )
        .scan(latest_regeneration=running_max("regenerated"))
        .scan(abandoned_until=preceding("latest_regeneration"))
        .where("NOT deleted AND (abandoned_until IS NULL OR opened >= abandoned_until)")
        .scan(number=position())
        .rows()
        .selectExpr("conv_id", "number - 1 AS turn", "role", "text")
    )


def _clear_superseded_events(log: DataFrame) -> DataFrame:
    """Clear the text of superseded events so that the collected deltas are bounded by the final message size."""
    resets_df = (
        log.where("kind != 'delta'")
        .groupBy(_MESSAGE_KEY)
        .agg(*named_exprs(last_reset="max(seq)"))
    )
    return lookup_join(log, resets_df, _MESSAGE_KEY, match_nulls=True).withColumn(
        "text", F.expr("if(seq < last_reset, '', text)")
    )


def _render_messages(
    template: ChatTemplate,
    trained_role: str,
    part_chars: int,
    messages: DataFrame,
    huge: bool,
) -> DataFrame:
    role, text = (
        template.escape(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    turns_df = messages.select(
        "conv_id",
        *named_exprs(
            turn=f"coalesce(bigint(turn), {_MAX_SEQ})",
            tie="xxhash64(coalesce(role, ''), coalesce(text, ''))",
        ),
        F.col("role").eqNullSafe(trained_role).alias("trained"),
        F.concat(F.lit(template.role_start), role, F.lit(template.role_end)).alias(
            "head"
        ),
        F.concat(text, F.lit(template.turn_end)).alias("body"),
    )
    offsets_df = (
        _build_sequences(turns_df, ["turn", "tie"], huge)
        .scan(stop=running_sum("length(head) + length(body)"))
        .rows()
        .selectExpr("*", "stop - length(head) - length(body) AS start")
    )
    parts_df = offsets_df.groupBy(
        "conv_id", *named_exprs(part=f"start div {part_chars}")
    ).agg(
        *named_exprs(
            origin="min(start)",
            turns="sort_array(collect_list(struct(start, head, body, trained)))",
        )
    )
    length_expr = f"bigint(length(it.body) - {len(template.turn_end)})"
    span_expr = (
        f"struct(it.start - origin + length(it.head) AS start, {length_expr} AS length)"
    )
    return parts_df.select(
        "conv_id",
        "part",
        *named_exprs(
            formatted="array_join(transform(turns, it -> it.head || it.body), '')",
            loss_spans=f"transform(filter(turns, it -> it.trained), it -> {span_expr})",
        ),
    )
