"""Reconstruct conversations from event logs and render them for training, using only built-in Spark functions.

Each event has a ``conv_id``, a ``seq`` that orders it within the conversation, the ``turn`` it applies to,
a ``kind``, a ``role`` and a ``text``:

- ``message`` starts the turn, ``edit`` replaces its text, and ``regenerate`` discards the current response.
  Each resets the turn's text to the event's text, which is often empty.
- ``delta`` appends streamed text.
- ``delete`` removes the turn until a later ``message``, ``edit`` or ``regenerate`` restores it.

The log is shuffled once, by conversation and part. Sorting, aggregation and rendering all reuse that partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    desc,
    expr,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tapeline.llm.columns import text_or_empty
from tapeline.llm.staging import staged
from tapeline.operators.joins import join_summary

# Chat template delimiters. A turn is rendered as OPEN + role + SAYS + text + CLOSE.
OPEN = "<turn>"
SAYS = "<says>"
CLOSE = "</turn>\n"

TURNS_PER_PART = 1024

# Skew threshold: turns with roughly this many events or more are compacted in parallel before reaching a single task.
CROWDED_TURN = 100_000

# Expected number of sampled events for a turn at the skew threshold. Sampling affects execution only, not results.
_HOT_TURN_SAMPLE_SIZE = 50

_RESET_KINDS = ("message", "edit", "regenerate", "delete")
_PART_KEY = ("conv_id", "part")


def escape_text(text: Column) -> Column:
    r"""Escape template delimiters in ``text``: backslashes are doubled, and ``<turn>`` becomes ``<\turn>``."""
    return regexp_replace(
        replace(text, lit("\\"), lit("\\\\")), r"<(?=/?turn>|says>)", r"<\\"
    )


def unescape_text(text: Column) -> Column:
    """Reverse the escaping applied by ``escape_text``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _part(turns_per_part: int) -> Column:
    return floor(col("turn") / turns_per_part)


def _filter_known_events(events: DataFrame) -> DataFrame:
    return events.filter(col("kind").isin("delta", *_RESET_KINDS)).select(
        "conv_id",
        "turn",
        coalesce(col("seq").cast("bigint"), lit(-(1 << 63))).alias("seq"),
        "kind",
        when(col("kind") != "delta", col("role")).alias("role"),
        text_or_empty().alias("text"),
    )


def _latest_reset_and_role_aggs() -> list[Column]:
    return [
        F.max(when(col("kind") != "delta", struct("seq", "kind", "text"))).alias(
            "restart"
        ),
        F.max(when(col("role").isNotNull(), struct("seq", "role")))["role"].alias(
            "role"
        ),
    ]


def _compacted(events: DataFrame) -> DataFrame:
    """Keep the latest reset and subsequent distinct deltas per ``message``, without sending all its events to one task."""
    resets = (
        events.filter("kind != 'delta'")
        .groupBy("message")
        .agg(*_latest_reset_and_role_aggs())
    )
    deltas = (
        events.filter("kind = 'delta'")
        .select("message", "seq", "kind", "text")
        .distinct()
    )
    deltas = join_summary(
        deltas,
        resets.select("message", col("restart.seq").alias("since")),
        ["message"],
        "left",
    )
    active_deltas = deltas.filter("since IS NULL OR seq >= since").select(
        "message.*", "seq", "kind", "text"
    )
    return resets.select("message.*", "restart.*", "role").unionByName(
        active_deltas, allowMissingColumns=True
    )


def _compact_hot_turns(events: DataFrame) -> DataFrame:
    """Compact turns whose estimated event count reaches ``CROWDED_TURN``, without changing the final messages."""
    keyed_events = events.withColumn("message", struct("conv_id", "turn"))
    sample_fraction = min(1.0, _HOT_TURN_SAMPLE_SIZE / CROWDED_TURN)
    sample_counts = (
        keyed_events.select("message")
        .sample(sample_fraction, seed=0)
        .groupBy("message")
        .count()
    )
    hot_turns = staged(
        sample_counts.filter(col("count") >= sample_fraction * CROWDED_TURN)
    )
    if hot_turns.isEmpty():
        return events
    other_events = keyed_events.join(hot_turns, "message", "left_anti").drop("message")
    return other_events.unionByName(
        _compacted(keyed_events.join(hot_turns, "message", "left_semi"))
    )


def _fold_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    event_log = (
        _compact_hot_turns(_filter_known_events(events))
        .withColumn("part", _part(turns_per_part))
        .repartition(*_PART_KEY)
    )
    latest_first_window = (
        Window.partitionBy(*_PART_KEY, "turn")
        .orderBy(desc("seq"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    event_log = event_log.withColumn(
        "since",
        F.max(when(col("kind") != "delta", col("seq"))).over(latest_first_window),
    )
    active_delta = when(
        expr("kind = 'delta' AND (since IS NULL OR seq >= since)"),
        struct("seq", "text"),
    )
    deltas = sort_array(collect_set(active_delta)).alias("deltas")
    turns = event_log.groupBy(*_PART_KEY, "turn").agg(
        *_latest_reset_and_role_aggs(), deltas
    )
    return turns.filter("restart.kind IS DISTINCT FROM 'delete'").select(
        *_PART_KEY,
        "turn",
        coalesce("role", lit("")).alias("role"),
        concat_ws("", "restart.text", "deltas.text").alias("text"),
    )


def _render_parts(messages: DataFrame, learn_to_stop: bool) -> DataFrame:
    header = concat(lit(OPEN), escape_text(col("role")), lit(SAYS))
    body = escape_text(col("text"))
    turns = messages.select(
        *_PART_KEY,
        "turn",
        (col("role") == "assistant").alias("learned"),
        length(header).alias("head_chars"),
        concat(header, body, lit(CLOSE)).alias("formatted"),
    )
    cumulative_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn", "formatted")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum(length("formatted")).over(cumulative_window)
    length_with_close = (length("formatted") - col("head_chars")).cast("bigint")
    span_length = length_with_close if learn_to_stop else length_with_close - len(CLOSE)
    span = struct(
        (end_offset - length_with_close).alias("start"), span_length.alias("length")
    )
    turns = turns.withColumn("span", when(col("learned"), span))
    sorted_turns = sort_array(collect_list(struct("turn", "formatted", "span"))).alias(
        "turns"
    )
    formatted = concat_ws("", "turns.formatted")
    spans = array_compact("turns.span")
    return (
        turns.groupBy(*_PART_KEY)
        .agg(sorted_turns)
        .select(*_PART_KEY, formatted.alias("formatted"), spans.alias("loss_spans"))
    )


def get_final_messages(events: DataFrame) -> DataFrame:
    """Return the ``conv_id``, ``turn`` and final ``role`` and ``text`` of every non-deleted turn.

    Deltas before a turn's latest reset are superseded and never collected: a task holds only the deltas
    of the final text, no matter how often the turn was edited or regenerated.

    A turn takes the latest non-null role from its non-delta events, or an empty string if there is none.
    Null text is treated as empty, and a null ``seq`` sorts first. When ``seq`` is tied, resets precede
    deltas, and remaining ties are broken by kind and text. Events are deduplicated. A null ``conv_id`` or
    ``turn`` is a valid grouping key. Unknown event kinds and extra columns are ignored.
    """
    return _fold_events(events, TURNS_PER_PART).drop("part")


def render(
    messages: DataFrame,
    learn_to_stop: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render final messages into rows of ``conv_id``, ``part``, ``formatted`` text and ``loss_spans``.

    Each span gives the zero-based ``start`` and the ``length``, in code points, of an assistant message.
    With ``learn_to_stop``, it includes the closing delimiter. Turns are grouped into rows by
    ``part = floor(turn / turns_per_part)``, so very long conversations are spread across rows and tasks.

    Null turns come last, in a null part, and a null role or text is treated as empty. Messages that share
    a turn are all rendered, ordered by their rendered text. Extra columns are ignored.
    """
    column_exprs = {
        "part": _part(turns_per_part),
        "role": coalesce("role", lit("")),
        "text": text_or_empty(),
    }
    return _render_parts(messages.withColumns(column_exprs), learn_to_stop)


def render_log(
    events: DataFrame, learn_to_stop: bool = False, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render an event log. Equivalent to ``get_final_messages`` followed by ``render``, with no shuffle in between."""
    return _render_parts(_fold_events(events, turns_per_part), learn_to_stop)


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, SAYS, 1)
        text = substring_index(turn, SAYS, -1)
        return struct(
            unescape_text(substring_index(role, OPEN, -1)).alias("role"),
            unescape_text(text).alias("text"),
        )

    return transform(array_remove(split(formatted, CLOSE), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by ``loss_spans``."""
    texts = transform(
        loss_spans,
        lambda span: unescape_text(formatted.substr(span["start"] + 1, span["length"])),
    )
    return concat_ws("", texts)
