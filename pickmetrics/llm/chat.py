"""Format conversations as training text with loss masks, treating the template as a black box.

A template is a function from turns to text. It is applied to successively longer prefixes of a
conversation, and the text each output appends to the previous one is that turn's span. The turn's
content is located within the span by substituting probe text and diffing the outputs. If an output
does not start with the previous one, the template has rewritten history, for example by dropping
the reasoning from earlier responses.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pickmetrics.functions.parsing import blank_if_null
from pickmetrics.llm.chat_templates import (
    Template,
    Turn,
    marked_turns,
    parse_marked_turns,
    unescape,
)
from pickmetrics.llm.frames import add_group_row_number
from pickmetrics.operators.skew import skew_join
from pickmetrics.workspace import materialize

TURNS_PER_PART = 64
CONTEXT_TURNS = 8

_PART_KEYS = ("conv_id", "part")
_TURNS_PER_SLICE = 256
_ROWS_PER_BATCH = 256
_SPAN_SCHEMA = "turn_no long, role string, start int, end int, text_start int, text_end int, loss boolean"
_PARTS_SCHEMA = f"""first_turn long, formatted string, spans array<struct<{_SPAN_SCHEMA}>>,
    rewrites_history boolean, is_whole boolean"""
_DIGESTS_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""

Row = dict[str, Any]


def format_chats(
    turns_df: DataFrame,
    template: Template = marked_turns,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    context_turns: int = CONTEXT_TURNS,
) -> DataFrame:
    """Render conversations as parts with ``conv_id``, ``first_turn``, ``formatted`` and ``spans``.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each span gives the start and end
    offsets, in code points, of a turn and its text, and whether that text counts toward the
    ``loss``. ``is_whole`` is true when the conversation has only one part.

    A task renders at most ``turns_per_part`` turns of a conversation at a time. Each later part is
    rendered after the preceding ``context_turns`` turns and stores only the appended text, so
    concatenating the parts gives the full rendering for any template that looks no further back.
    When the template rewrites history, a new part starts, flagged ``rewrites_history``, which
    repeats its context without spans. Each turn is therefore trained on once, as it was rendered
    when it was the last turn.

    Turns are ordered by ``turn``, nulls last, then by role and text; duplicates are kept. A null
    role or text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    if not 0 < context_turns <= turns_per_part:
        raise ValueError("context_turns must be at least 1 and at most turns_per_part")
    text_cols = (
        make_valid_utf8(blank_if_null(col(name))).alias(name)
        for name in ("role", "text")
    )
    cleaned_df = turns_df.select("conv_id", "turn", *text_cols)
    is_long = col("count") > turns_per_part
    long_counts_df = materialize(
        cleaned_df.groupBy("conv_id").count().where(is_long), "long-conversations"
    )
    joined_df = skew_join(cleaned_df, long_counts_df, ["conv_id"], "left")
    short_df = joined_df.where(isnull("count")).withColumn("part", lit(0))
    assigned_df = short_df.union(
        _assign_turns_to_parts(joined_df.where(is_long), turns_per_part, context_turns)
    )

    def render_partition(rows: Iterator[Row]) -> Iterator[Row]:
        for (conv_id, part_no, turn_count), group in groupby(
            rows, itemgetter(*_PART_KEYS, "count")
        ):
            turns = [Turn(row["role"], row["text"]) for row in group]
            context_size = context_turns if part_no else 0
            parts = _parts(
                template, turns, context_size, part_no * turns_per_part, loss_roles
            )
            for part in parts:
                yield {
                    "conv_id": conv_id,
                    "is_whole": not turn_count and len(parts) == 1,
                    **part,
                }

    sorted_df = assigned_df.repartition(*_PART_KEYS).sortWithinPartitions(
        *_PART_KEYS, *_turn_order()
    )
    return _map_partitions(sorted_df, render_partition, _PARTS_SCHEMA)


def digest_formatted_chats(parts_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests from the default template's output.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline, and
    ``loss_sha256`` hashes the unescaped text under the loss mask. Comparing them with digests of
    the source verifies that nothing was dropped or injected. Hashing is inherently sequential, so
    a conversation's parts are streamed through a single task, one at a time.
    """

    def digest_single_part_chats(rows: Iterator[Row]) -> Iterator[Row]:
        for part in rows:
            is_whole = part["is_whole"]
            yield (
                {"conv_id": part["conv_id"], "digests": _compute_digests([part])}
                if is_whole
                else part
            )

    def digest_multipart_chats(rows: Iterator[Row]) -> Iterator[Row]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            first = next(group)
            yield {
                "conv_id": conv_id,
                **(first["digests"] or _compute_digests(chain([first], group))),
            }

    partial_df = _map_partitions(
        parts_df,
        digest_single_part_chats,
        f"{_PARTS_SCHEMA}, digests struct<{_DIGESTS_SCHEMA}>",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_partitions(sorted_df, digest_multipart_chats, _DIGESTS_SCHEMA)


def _turn_order() -> list[Column]:
    return [isnull("turn"), *map(col, ("turn", "role", "text"))]


def _assign_turns_to_parts(
    turns_df: DataFrame, turns_per_part: int, context_turns: int
) -> DataFrame:
    """Assign each turn to a ``part``, duplicating it into the next part if needed as context."""
    slice_id = coalesce(floor(col("turn") / _TURNS_PER_SLICE), lit(1 << 62))
    numbered_df = add_group_row_number(
        turns_df, "turn_no", col("conv_id"), slice_id, _turn_order()
    )
    first_part, last_part = (
        floor((col("turn_no") + n) / turns_per_part) for n in (0, context_turns)
    )
    return numbered_df.withColumn(
        "part", explode(sequence(first_part, last_part))
    ).drop("turn_no")


def _compute_digests(parts: Iterable[Row]) -> Row:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in parse_marked_turns(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in filter(itemgetter("loss"), part["spans"]):
            text = unescape(part["formatted"][span["text_start"] : span["text_end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _parts(
    template: Template,
    turns: Sequence[Turn],
    context_size: int,
    first_turn: int,
    loss_roles: Collection[str],
) -> list[Row]:
    """Render the turns after the first ``context_size`` as parts, numbering from ``first_turn``."""
    parts: list[Row] = []
    prev_output = (
        template(turns[:context_size]) if 0 < context_size < len(turns) else ""
    )
    for turn_no, num_turns in enumerate(
        range(context_size + 1, len(turns) + 1), first_turn
    ):
        output = template(turns[:num_turns])
        role = turns[num_turns - 1].role
        is_rewritten = not output.startswith(prev_output)
        if is_rewritten or not parts:
            part_offset = 0 if is_rewritten else len(prev_output)
            parts.append(
                {"first_turn": turn_no, "spans": [], "rewrites_history": is_rewritten}
            )
        text_start, text_end = _find_text_bounds(template, turns[:num_turns], output)
        start = min(_common_prefix_length(prev_output, output), text_start)
        bounds = dict(
            start=start, end=len(output), text_start=text_start, text_end=text_end
        )
        span = {
            name: max(position - part_offset, 0) for name, position in bounds.items()
        }
        parts[-1]["spans"].append(
            dict(turn_no=turn_no, role=role, loss=role in loss_roles, **span)
        )
        parts[-1]["formatted"], prev_output = output[part_offset:], output
    return parts


def _find_text_bounds(
    template: Template, turns: Sequence[Turn], output: str
) -> tuple[int, int]:
    """Locate the last turn's text in ``output``; if omitted, return an empty span at the end."""
    output_a, output_b = (
        template([*turns[:-1], turns[-1]._replace(text=probe)]) for probe in "ab"
    )
    prefix_len = min(
        _common_prefix_length(output_a, output_b),
        _common_prefix_length(output_a, output),
    )
    suffix_len = min(
        _common_prefix_length(output_a[::-1], output_b[::-1]),
        _common_prefix_length(output_a[::-1], output[::-1]),
    )
    return prefix_len, max(len(output) - suffix_len, prefix_len)


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[Row]], Iterator[Row]], schema_ddl: str
) -> DataFrame:
    """Stream each partition through ``func``, whose rows have ``conv_id`` plus ``schema_ddl``."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(schema_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)
