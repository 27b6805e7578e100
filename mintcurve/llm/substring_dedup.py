"""Deduplicate lines and passages by hashing units of text and grouping by digest.

Each line or paragraph is a unit. A passage pasted into the middle of a line shares no complete
line with its source, so word n-grams that start at content-defined anchors are units too.
All units are normalised and hashed the same way. The earliest occurrence of each digest is kept,
and the others are removed using their offsets in the original text.

A duplicate extends beyond its anchor n-grams, so each includes a margin of words on either side.
Margins that match those of the earliest occurrence are removed too. Where they differ, a second
pass hashes the n-gram at every word to find the exact boundaries of the duplicate.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintcurve.llm.documents import KEY_TYPE, document_key, document_text, stored
from mintcurve.llm.words import (
    block_slices,
    byte_lengths,
    chain_hashes,
    hash_strings,
    split_words,
    utf8_bytes,
    word_starts,
)
from mintcurve.operators.joins import join_lookup

_OCCURRENCE_SCHEMA = (
    f"rank long, key {KEY_TYPE}, start int, end int, high long, low long, context long"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """The text units to compare, ignoring case, Unicode compatibility forms and word spacing.

    Lines (or blocks separated by blank lines, if ``paragraphs`` is set) are compared when they have
    at least ``min_words`` words. Any duplicated passage of ``passage_words`` words, wherever it
    starts, has the same anchor n-gram of ``stretch_words`` words in both copies, and the later copy
    is removed in full. Shorter duplicates are also removed if they happen to share an anchor.
    ``passage_words=None`` compares whole lines only.
    """

    paragraphs: bool = False
    min_words: int = 1
    passage_words: int | None = 50
    stretch_words: int = 32

    def __post_init__(self) -> None:
        if (
            self.passage_words is not None
            and not 3 <= self.stretch_words <= self.passage_words
        ):
            raise ValueError("a stretch needs three words and must fit into a passage")


def remove_duplicate_substrings(
    docs: DataFrame,
    units: SubstringDedupConfig = SubstringDedupConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate substrings, keeping the earliest occurrence of each.

    Returns ``doc_id``, ``text``, ``removed_chars`` and ``removed_spans`` for each row of ``docs``.
    Occurrences are ordered by the integer ``rank``, then by id (both nulls last), then by offset.
    A span covers ``[start, end)`` in code points of the original text, including trailing
    whitespace; adjacent spans are merged. The remaining text is unchanged, so null and empty texts
    are preserved. Rows with the same id and text count as one document and get the same result.
    Empty input produces empty output.
    """
    rank_col = F.coalesce(
        (F.lit(0) if rank is None else rank).cast("long"), F.lit((1 << 63) - 1)
    )
    texts = docs.select(
        rank_col.alias("rank"), document_key(), document_text().alias("text")
    )
    spans = stored(_merge_overlapping_spans(_find_duplicate_spans(texts, units)))
    original_text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    docs_with_spans = join_lookup(
        docs.select(document_key(), original_text), spans, ["key"], "left"
    )
    removed_spans = F.coalesce("spans", F.array())
    return docs_with_spans.select(
        "key.doc_id",
        F.arrow_udf(_remove_spans, "string")("text", removed_spans).alias("text"),
        F.coalesce("removed_chars", F.lit(0)).alias("removed_chars"),
        removed_spans.alias("removed_spans"),
    )


def _find_duplicate_spans(texts: DataFrame, units: SubstringDedupConfig) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of each span to remove. Spans may overlap."""
    duplicates = _find_repeated_digests(texts, _hash_units, units)
    if units.passage_words is None:
        return _later_occurrences(duplicates)

    duplicates = stored(duplicates)
    overlaps_first = (F.col("key") == F.col("first.key")) & (
        F.col("start") < F.col("first.end")
    )
    # Rehash the first occurrence too if another one has a different context or overlaps it.
    rehash_first = overlaps_first & (
        F.col("varies") | (F.col("start") > F.col("first.start"))
    )
    start = (
        F.when(rehash_first, F.col("first.start"))
        .otherwise(F.col("start"))
        .alias("start")
    )
    unresolved = duplicates.filter(~F.col("alike") | rehash_first).select(
        "key", start, "end"
    )
    refined = _find_repeated_digests(
        join_lookup(texts, stored(_merge_overlapping_spans(unresolved)), ["key"]),
        _hash_spans,
        units,
    )
    return _later_occurrences(duplicates.filter("alike").unionByName(refined))


def _find_repeated_digests(
    texts: DataFrame,
    hash_fn: Callable[[pa.RecordBatch, SubstringDedupConfig], pa.RecordBatch],
    units: SubstringDedupConfig,
) -> DataFrame:
    """Return every occurrence of a repeated digest, joined to its ``first`` occurrence.

    ``alike`` is true if the row's context matches that of the first occurrence. ``varies`` is true
    if any occurrence of the digest has a different context.
    """

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in block_slices(byte_lengths(batch["text"])):
                yield hash_fn(batch[block_slice], units)

    occurrences = stored(texts.mapInArrow(hash_blocks, _OCCURRENCE_SCHEMA))
    first_occurrences = stored(
        occurrences.groupBy("high", "low")
        .agg(
            F.min(F.struct("rank", "key", "start", "end", "context")).alias("first"),
            (F.min("context") != F.max("context")).alias("varies"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("occurrences") > 1)
    )
    duplicates = join_lookup(occurrences, first_occurrences, ["high", "low"])
    first = F.struct("first.key", "first.start", "first.end").alias("first")
    context_matches = (F.col("context") == F.col("first.context")).alias("alike")
    return duplicates.select("key", "start", "end", first, context_matches, "varies")


def _later_occurrences(duplicates: DataFrame) -> DataFrame:
    # In periodic text a later occurrence can overlap the first, which must be kept intact.
    first_end = F.when(F.col("key") == F.col("first.key"), F.col("first.end"))
    spans = duplicates.select(
        "key", F.greatest("start", first_end).alias("start"), "end"
    )
    return spans.filter(F.col("start") < F.col("end"))


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into sorted, disjoint ``spans`` per ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn("span", F.count_if("opens").over(window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("removed_chars"),
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: str | None, text_spans: list[dict]) -> str | None:
        bounds = [
            0,
            *(offset for span in text_spans for offset in (span["start"], span["end"])),
            None,
        ]
        return text and "".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    blocks = (
        pa.array(
            map(
                remove_from_text,
                texts[block_slice].to_pylist(),
                spans[block_slice].to_pylist(),
            ),
            pa.string(),
        )
        for block_slice in block_slices(byte_lengths(texts.fill_null("")))
    )
    return pa.concat_arrays(list(blocks))


def _hash_units(block: pa.RecordBatch, units: SubstringDedupConfig) -> pa.RecordBatch:
    """Hash lines and anchor n-grams. An n-gram's offsets and ``context`` include its margins."""
    word_hashes, row_indices = _hash_words(block["text"])
    starts, ends, line_breaks = _word_offsets(block["text"], row_indices)

    is_unit_start = (np.diff(row_indices, prepend=-1) != 0) | (
        line_breaks > int(units.paragraphs)
    )
    bounds = np.append(np.flatnonzero(is_unit_start), len(word_hashes))
    has_min_words = np.diff(bounds) >= units.min_words
    start_idx = bounds[:-1][has_min_words]
    end_idx = bounds[1:][has_min_words]
    digests = _hash_word_ranges(word_hashes, start_idx, end_idx)
    contexts = np.zeros_like(start_idx)
    if units.passage_words is not None:
        array_pairs = zip(
            (start_idx, end_idx, digests, contexts),
            _select_anchor_ngrams(word_hashes, row_indices, units),
        )
        start_idx, end_idx, digests, contexts = map(np.concatenate, array_pairs)
    return _build_occurrence_batch(
        block,
        row_indices[start_idx],
        starts[start_idx],
        ends[end_idx - 1],
        *digests.T,
        contexts,
    )


def _hash_spans(block: pa.RecordBatch, units: SubstringDedupConfig) -> pa.RecordBatch:
    """Hash every n-gram contained in one of a text's ``spans``, without margins."""
    pairs = zip(block["text"].to_pylist(), block["spans"].to_pylist())
    substrings = (
        text[span["start"] : span["end"]] for text, spans in pairs for span in spans
    )
    span_texts = pa.array(substrings, pa.string())
    word_hashes, span_indices = _hash_words(span_texts)
    starts, ends, _ = _word_offsets(span_texts, span_indices)
    start_idx, end_idx, digests = _hash_ngrams(
        word_hashes, _ngram_starts(span_indices, units.stretch_words), units
    )

    row_indices = pc.list_parent_indices(block["spans"]).to_numpy()[
        span_indices[start_idx]
    ]
    offsets = (
        block["spans"].flatten().field("start").to_numpy()[span_indices[start_idx]]
    )
    char_bounds = starts[start_idx] + offsets, ends[end_idx - 1] + offsets
    return _build_occurrence_batch(
        block, row_indices, *char_bounds, *digests.T, np.zeros_like(start_idx)
    )


def _build_occurrence_batch(
    block: pa.RecordBatch, row_indices: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    doc_metadata = block.select(["rank", "key"]).take(row_indices)
    names = ["rank", "key", "start", "end", "high", "low", "context"]
    return pa.record_batch([*doc_metadata.columns, *columns], names)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source row index of each normalised word."""
    vocabulary, codes, row_indices = split_words(texts)
    return (
        hash_strings(pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKC")))[codes],
        row_indices,
    )


def _word_offsets(
    texts: pa.Array, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start, end (including trailing whitespace) and preceding newline count."""
    data = utf8_bytes(texts)
    byte_offsets = word_starts(texts)
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    continuation_counts = np.searchsorted(np.flatnonzero(data >> 6 == 2), byte_offsets)
    starts = (
        byte_offsets - continuation_counts - (np.cumsum(lengths) - lengths)[row_indices]
    )
    ends = np.where(
        np.diff(row_indices, append=-1) == 0, np.roll(starts, -1), lengths[row_indices]
    )
    line_breaks = np.diff(
        np.searchsorted(np.flatnonzero(data == 0x0A), byte_offsets), prepend=0
    )
    return starts.astype(np.int32), ends.astype(np.int32), line_breaks


def _ngram_starts(row_indices: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every n-gram of ``width`` words that lies within a single text."""
    return np.flatnonzero(row_indices[: 1 - width] == row_indices[width - 1 :])


def _select_anchor_ngrams(
    word_hashes: np.ndarray, row_indices: np.ndarray, units: SubstringDedupConfig
) -> tuple[np.ndarray, ...]:
    """Select the n-gram with the smallest leading trigram hash in each passage.

    Returns the bounds, digest and context of each. The bounds cover every passage that could
    contain the n-gram, and the context is the hash of that whole range.
    """
    margin = units.passage_words - units.stretch_words
    anchors = passage_starts = _ngram_starts(row_indices, units.passage_words)
    if len(passage_starts):
        trigram_hashes = chain_hashes(
            chain_hashes(word_hashes[:-2], word_hashes[1:-1]), word_hashes[2:]
        ).astype(np.uint32)
        windows = sliding_window_view(trigram_hashes, margin + 1)
        anchors = np.unique(passage_starts + windows.argmin(axis=1)[passage_starts])
    start_idx, end_idx, digests = _hash_ngrams(word_hashes, anchors, units)
    end_idx = np.minimum(
        end_idx + margin, np.searchsorted(row_indices, row_indices[start_idx], "right")
    )
    start_idx = np.maximum(
        start_idx - margin, np.searchsorted(row_indices, row_indices[start_idx], "left")
    )
    return (
        start_idx,
        end_idx,
        digests,
        _hash_word_ranges(word_hashes, start_idx, end_idx)[:, 0],
    )


def _hash_ngrams(
    word_hashes: np.ndarray, start_idx: np.ndarray, units: SubstringDedupConfig
) -> tuple[np.ndarray, ...]:
    """Return the bounds and digests of the n-grams starting at the word indices ``start_idx``.

    In a run of identical overlapping n-grams, all but the first are merged into one occurrence.
    """
    end_idx = start_idx + units.stretch_words
    digests = _hash_word_ranges(word_hashes, start_idx, end_idx)

    repeats_previous = np.zeros(len(start_idx), bool)
    repeats_previous[1:] = (start_idx[1:] < end_idx[:-1]) & (
        digests[1:] == digests[:-1]
    ).all(axis=1)
    run_starts = np.flatnonzero(~(repeats_previous & np.roll(repeats_previous, 1)))
    return (
        start_idx[run_starts],
        end_idx[np.roll(run_starts, -1) - 1],
        digests[run_starts],
    )


def _hash_word_ranges(
    word_hashes: np.ndarray, start_idx: np.ndarray, end_idx: np.ndarray
) -> np.ndarray:
    """Return the 128-bit digest of each word range as two longs."""
    view = memoryview(word_hashes)
    digests = (
        xxhash.xxh3_128_digest(view[start:end])
        for start, end in zip(start_idx.tolist(), end_idx.tolist())
    )
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
