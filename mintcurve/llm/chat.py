"""Format conversations for training using vectorized Arrow buffer operations.

Each turn consists of segments: an opening marker, the escaped text and a closing marker. A prefix
sum of their lengths gives each segment's output offset, and all segments of one type are then
scattered at once into a preallocated Arrow buffer. No string is built per turn or conversation.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.llm.documents import stored
from mintcurve.llm.words import block_slices, byte_lengths, concat_ranges, utf8_bytes
from mintcurve.operators.joins import join_lookup

_ESCAPE = "\\"
_FORMATTED_SCHEMA = (
    "conv_id long, part long, piece long, is_whole boolean, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit conversation turns.

    ``markers`` maps each known role to its opening and closing strings. For any other role, the
    name is written between the first two ``other_markers`` and the turn ends with the third. Texts
    and role names are escaped by doubling backslashes and inserting one after the first character
    of every control string. This prevents marker injection and lets :meth:`parse` recover the
    exact turns.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other_markers: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        openers = [
            self.other_markers[0],
            *(opener for opener, _ in self.markers.values()),
        ]
        if len(set(openers)) < len(openers):
            raise ValueError("each role needs an opening marker of its own")
        for control in self.controls:
            if len(control) < 2 or _ESCAPE in control:
                raise ValueError(f"{control!r} needs two characters and no backslash")
            suffixes = [control[start:] for start in range(1, len(control))]
            for other in self.controls:
                if (other != control and other in control) or other.startswith(
                    tuple(suffixes)
                ):
                    raise ValueError(
                        f"the markers {control!r} and {other!r} can overlap"
                    )

    @cached_property
    def controls(self) -> list[str]:
        """All control strings."""
        return sorted({*self.other_markers}.union(*self.markers.values()))

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control strings in ``texts``."""
        texts = pc.replace_substring(texts, _ESCAPE, 2 * _ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + _ESCAPE + control[1:]
            )
        return texts

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape` to recover the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in a formatted conversation."""
        roles = {opener: role for role, (opener, _) in self.markers.items()}
        tokens = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        segments = zip(tokens[1::2], map(self.unescape, tokens[2::2]))
        for opener, content in segments:
            yield (
                (roles[opener], content)
                if opener in roles
                else (content, next(segments)[1])
            )
            next(segments)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``piece``, ``is_whole``, ``n_turns``, ``text`` and
    ``loss_spans``. Spans are ``[start, end)`` code point ranges covering the text of the template's
    loss roles, excluding markers. Each row has at most ``turns_per_part`` turns, so very long
    conversations are distributed across tasks: turn numbers are bucketed into parts, and parts made
    oversized by duplicate or null turn numbers are split into pieces. Concatenating the texts by
    ``part`` and ``piece`` gives the full conversation; ``is_whole`` marks unsplit conversations.

    Turns are sorted by number (nulls last), then role and text. Duplicate rows are preserved. A null
    role or text is treated as empty, and rows with a null id form one conversation. Empty input
    produces empty output.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn")
    role, text = (
        F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    conversation = F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )
    df = turns.select(conversation, turn, role, text)
    df = df.withColumn("part", F.expr(f"turn div {turns_per_part:d}"))
    pieces = _split_oversized_parts(df, turns_per_part)
    parts = pieces.groupBy(
        F.col("conversation.conv_id"), "part", "piece", "is_whole"
    ).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"),
        F.sum(F.octet_length("text")).alias("bytes"),
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["bytes"].to_numpy()):
                yield _format_batch(batch[block], template)

    return parts.mapInArrow(format_batches, _FORMATTED_SCHEMA)


def _split_oversized_parts(df: DataFrame, max_rows: int) -> DataFrame:
    """Add ``is_whole`` and a ``piece`` id that splits parts into groups of at most ``max_rows``.

    Rows of oversized parts are globally sorted and split by position. A materialized row id breaks
    ties, which lets the sort distribute duplicate rows across partitions and keeps positions
    deterministic on task retries.
    """
    keys = ["conversation", "part"]
    part_sizes = stored(df.groupBy(*keys).count())
    is_oversized = F.col("count") > max_rows
    is_split = (F.count("*") > 1) | F.bool_or(is_oversized)
    split_conversations = (
        part_sizes.groupBy("conversation")
        .agg(is_split.alias("is_split"))
        .filter("is_split")
    )
    flagged_df = join_lookup(
        df, stored(join_lookup(part_sizes, split_conversations, keys[:1])), keys, "left"
    )
    flagged_df = flagged_df.withColumn("is_whole", F.col("is_split").isNull())

    row_id = F.monotonically_increasing_id()
    oversized_df = stored(flagged_df.filter(is_oversized).withColumn("serial", row_id))
    sorted_df = oversized_df.orderBy(
        *keys, "turn", "role", "text", "serial"
    ).withColumn("place", row_id)
    split_df = sorted_df.select(
        *flagged_df.columns, F.expr(f"place div {max_rows:d}").alias("piece")
    )
    unsplit_df = flagged_df.filter(F.col("is_whole") | ~is_oversized).withColumn(
        "piece", F.lit(0)
    )
    return unsplit_df.unionByName(split_df)


def _format_batch(parts: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    turn_counts = pc.list_value_length(parts["turns"]).to_numpy().astype(np.int64)
    turn_offsets = np.append(0, np.cumsum(turn_counts))
    _, roles, texts = parts["turns"].flatten().flatten()
    segments = _build_segments(roles, texts, template)
    segments_per_turn = len(segments)

    lengths = np.stack([byte_lengths(segment) for segment in segments.values()], axis=1)
    offsets = np.append(0, np.cumsum(lengths))
    buffer = pa.allocate_buffer(offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments.values()):
        output[concat_ranges(offsets[i:-1:segments_per_turn], lengths[:, i])] = (
            utf8_bytes(segment)
        )
    text_offsets = pa.py_buffer(offsets[turn_offsets * segments_per_turn])
    formatted = pa.LargeStringArray.from_buffers(len(parts), text_offsets, buffer).cast(
        pa.string()
    )

    loss_mask = pc.is_in(roles, pa.array(template.loss_roles, roles.type))
    spans = _loss_spans(
        segments, turn_offsets, loss_mask.to_numpy(zero_copy_only=False)
    )
    key_cols = {name: parts[name] for name in ("conv_id", "part", "piece", "is_whole")}
    return pa.record_batch(
        key_cols | {"n_turns": turn_counts, "text": formatted, "loss_spans": spans}
    )


def _build_segments(
    roles: pa.Array, texts: pa.Array, template: ChatTemplate
) -> dict[str, pa.Array]:
    """Build one array per segment type for all turns, ordered as segments appear in a turn."""
    role_indices = pc.index_in(roles, pa.array(list(template.markers), roles.type))
    role_markers = [
        (opener, "", closer) for opener, closer in template.markers.values()
    ]
    openers, dividers, closers = (
        pa.array(markers).take(role_indices.fill_null(len(role_markers)))
        for markers in zip(*role_markers, template.other_markers)
    )
    return {
        "opener": openers,
        "name": template.escape(pc.if_else(role_indices.is_null(), roles, "")),
        "divider": dividers,
        "content": template.escape(texts),
        "closer": closers,
    }


def _loss_spans(
    segments: dict[str, pa.Array], turn_offsets: np.ndarray, loss_mask: np.ndarray
) -> pa.Array:
    """Return each part's code point spans for the content of turns selected by ``loss_mask``."""
    lengths = np.stack(
        [pc.utf8_length(segment).to_numpy() for segment in segments.values()], 1
    )
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    loss_turns = np.flatnonzero(loss_mask)
    part_starts = np.repeat(
        offsets[turn_offsets[:-1] * len(segments)], np.diff(turn_offsets)
    )[loss_turns]
    content_indices = loss_turns * len(segments) + list(segments).index("content")
    bounds = [
        offsets[content_indices] - part_starts,
        offsets[content_indices + 1] - part_starts,
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(loss_turns, turn_offsets).astype(np.int32), spans
    )
