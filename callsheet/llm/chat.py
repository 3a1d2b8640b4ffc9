"""Format conversations with any chat template and compute loss mask spans.

The template is treated as a black box. Each prefix of a conversation is rendered, and the text
added since the previous rendering is the span of the last turn. Rendering that turn with two probe
strings as its content separates the message text from the template's delimiters.

Some templates rewrite history, for instance by dropping earlier reasoning. This is detected when a
rendering does not start with the previous one. The previous rendering is then emitted as a separate
example, so every response is trained on once, in its original context.
"""

import sys
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, posexplode_outer
from pyspark.sql.pandas.types import from_arrow_type

from callsheet.functions.expressions import named_columns
from callsheet.llm.chat_templates import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from callsheet.llm.words import limit_arrow_batch_size
from callsheet.operators.ordering import with_row_number
from callsheet.sources.scratch import store

# Rendering every prefix is quadratic in the number of turns rendered together.
TURNS_PER_PART = 512

_SPAN_OFFSET_FIELDS = ("start", "text_start", "text_end", "end")
_SPAN_TYPE = pa.struct(
    {
        "role": pa.string(),
        **dict.fromkeys(_SPAN_OFFSET_FIELDS, pa.int64()),
        "has_loss": pa.bool_(),
    }
)
_EXAMPLES_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "spans": pa.list_(_SPAN_TYPE),
            "rewrites_history": pa.bool_(),
        }
    )
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Render each conversation's rows (`conv_id`, `turn`, `role`, `text`) in turn order.

    Returns one row per conversation, regardless of length, with `conv_id`, `text` and per-turn
    `spans`. Each span has `role`, `has_loss` and zero-based code point offsets for the turn
    (`start`, `end`) and its content (`text_start`, `text_end`). Additional rows, numbered by
    `example`, appear only if the template `rewrites_history`. Every turn has exactly one span.

    Null roles and texts are treated as empty. Null turns sort last, with ties broken by role and
    then text. Duplicate rows become repeated turns, rows with a null id form one conversation, and
    empty input gives empty output. Other columns are ignored and may have any name. A row needs
    about ten times its size in memory; use `format_in_parts` for conversations that do not fit.
    """
    turns_per_part = TURNS_PER_PART if template.is_stateless else sys.maxsize
    parts = format_in_parts(
        turns, template, loss_roles=loss_roles, turns_per_part=turns_per_part
    )
    return join_parts(parts)


def format_in_parts(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Like `format_conversations`, but split long conversations into one row per `part`.

    These rows are flagged `is_split` and rendered by separate tasks. If the template `is_stateless`,
    each part contains only its own segment of the text, so row and task sizes stay bounded. A
    segment is not a complete training example: stream the parts in order, or use `join_parts`.
    With other templates, each part's text starts with all earlier turns, without spans for them.
    """
    limit_arrow_batch_size(turns)

    @arrow_udf(from_arrow_type(_EXAMPLES_TYPE))
    def render(parts: pa.Array, part_indices: pa.Array) -> pa.Array:
        def render_part(part: pa.ListScalar, part_index: pa.Int64Scalar) -> list[tuple]:
            messages = [Turn(turn["role"], turn["text"]) for turn in part.as_py()]
            start = 0 if template.is_stateless else part_index.as_py() * turns_per_part
            return list(
                render_incrementally(
                    messages[start:], template, loss_roles, messages[:start]
                )
            )

        return pa.array(map(render_part, parts, part_indices), _EXAMPLES_TYPE)

    return (
        _split_into_parts(turns, turns_per_part, with_earlier=not template.is_stateless)
        .select(
            "*", posexplode_outer(render("turns", "part")).alias("example", "rendered")
        )
        .select("conversation.conv_id", "is_split", "part", "example", "rendered.*")
    )


def join_parts(parts: DataFrame) -> DataFrame:
    """Concatenate the parts rendered by a stateless template and shift their span offsets."""
    columns = ("conv_id", "example", "text", "spans", "rewrites_history")
    offset = (
        "sum(length(text)) OVER (PARTITION BY conv_id ORDER BY part) - length(text)"
    )
    bounds = ", ".join(
        f"span.{bound} + offset AS {bound}" for bound in _SPAN_OFFSET_FIELDS
    )
    span = f"struct(span.role AS role, {bounds}, span.has_loss AS has_loss)"
    shifted = f"transform(spans, span -> {span})"
    joined = (
        parts.where("is_split")
        .select("*", *named_columns(offset=offset))
        .groupBy("conv_id", "example", "rewrites_history")
        .agg(
            *named_columns(
                parts=f"sort_array(collect_list(struct(part, text, {shifted} AS spans)))"
            )
        )
        .select(
            "*",
            *named_columns(
                text="array_join(parts.text, '')", spans="flatten(parts.spans)"
            ),
        )
    )
    return parts.where("NOT is_split").select(*columns).union(joined.select(*columns))


def render_incrementally(
    turns: Sequence[Turn],
    template: ChatTemplate,
    loss_roles: Collection[str],
    prior_turns: Sequence[Turn] = (),
) -> Iterator[tuple[str, list[tuple], bool]]:
    """Yield `(text, spans, rewrites_history)` for each example, with `prior_turns` as context."""
    history = [Turn(*map(template.escape, turn)) for turn in prior_turns]
    text = template.render(history) if history else ""
    spans = []
    rewritten = False
    for turn in turns:
        role, escaped_text = map(template.escape, turn)
        rendered, probe_a, probe_b = (
            template.render([*history, Turn(role, content)])
            for content in (escaped_text, "0", "1")
        )
        start = _common_prefix_length(text, rendered)
        if start < len(text):
            if spans:
                yield text, spans, rewritten
            spans, rewritten = [], True
        prefix_len = _common_prefix_length(probe_a, probe_b)
        text_start = max(start, _common_prefix_length(probe_a[:prefix_len], rendered))
        reversed_tails = probe_a[prefix_len:][::-1], probe_b[prefix_len:][::-1]
        suffix_len = min(
            _common_prefix_length(tail, rendered[text_start:][::-1])
            for tail in reversed_tails
        )
        bounds = start, text_start, len(rendered) - suffix_len, len(rendered)
        spans.append((turn.role, *bounds, turn.role in loss_roles))
        history.append(Turn(role, escaped_text))
        text = rendered
    yield text, spans, rewritten


def _common_prefix_length(left: str, right: str) -> int:
    """Return the longest common prefix length, using binary search so comparisons run in `str`."""
    if right.startswith(left):
        return len(left)
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if right.startswith(left[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _split_into_parts(
    turns: DataFrame, turns_per_part: int, with_earlier: bool
) -> DataFrame:
    """Collect the ordered `turns` of each part. Only long conversations incur row numbering.

    Args:
        with_earlier: Whether to prepend the turns of all preceding parts to each part.
    """
    entries = turns.select(
        *named_columns(
            conversation="struct(conv_id)",
            entry="""struct(
                turn IS NULL AS is_unplaced, turn,
                coalesce(role, '') AS role, coalesce(text, '') AS text
            )""",
        )
    )
    turn_counts = entries.groupBy("conversation").count()
    long_convs = store(turn_counts.where(f"count > {turns_per_part}").drop("count"))

    def aggregate_turns(df: DataFrame, part_expr: str, is_split: bool) -> DataFrame:
        grouped = df.select("*", *named_columns(part=part_expr)).groupBy(
            "conversation", "part"
        )
        ordered = grouped.agg(*named_columns(turns="sort_array(collect_list(entry))"))
        return ordered.withColumn("is_split", lit(is_split))

    if long_convs.isEmpty():
        return aggregate_turns(entries, "0L", False)
    long_entries, short_entries = (
        entries.join(long_convs, "conversation", how) for how in ("semi", "anti")
    )
    numbered = with_row_number(long_entries, ["entry"], "place", ["conversation"])
    part_expr = f"(place - 1) DIV {turns_per_part}"
    if with_earlier:
        last_parts = store(
            numbered.groupBy("conversation").agg(
                *named_columns(last_part=f"max({part_expr})")
            )
        )
        numbered = numbered.join(last_parts, "conversation")
        part_expr = f"explode(sequence({part_expr}, last_part))"
    return aggregate_turns(short_entries, "0L", False).unionByName(
        aggregate_turns(numbered, part_expr, True)
    )
