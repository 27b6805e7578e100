"""Finding benchmark items inside documents, by a size-partitioned MinHash containment search.

A short item has almost no Jaccard similarity with a long document that contains it. So items are
partitioned by size, in powers of two, and each partition is compared with windows of its own size,
under as many bands as its containment threshold needs (after Zhu et al., 2016). The signature of a
window is the least of its halves', so all partitions share one pass of hashing. Candidates are then
verified on the words themselves, against the whole document. An item shorter than a shingle is its
own one shingle, in a partition that is compared with the runs of just as many words.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.llm.banding import bands_needed, min_shared_shingles
from mintcurve.llm.documents import document_key, document_text, drop_keys, stored
from mintcurve.llm.words import (
    normalize_texts,
    map_texts,
    concat_ranges,
    shingle_hashes,
    split_words,
)
from mintcurve.operators.joins import join_lookup

_MATCHES_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)

# Estimated index overhead per item (signature and metadata), excluding its text.
_ITEM_BYTES = 1024
# A lookup table on the low bits of a partition's MinHashes rejects most windows before any search.
_PREFILTER_MASK = (1 << 20) - 1
# Matches one character of a script that is written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Match criteria and search settings for contamination detection.

    A document matches an item if it contains at least the fraction ``containment`` of the item's
    distinct shingles of ``shingle_words`` words, or all words of a shorter item consecutively.
    Case, punctuation and spacing are ignored, and in scripts without spaces each character is a
    word. The false negative probability per pair is at most ``miss_probability``, and there are no
    false positives. The broadcast index is limited to roughly ``max_index_bytes``; a larger
    benchmark is searched in multiple passes.
    """

    shingle_words: int = 5
    containment: float = 0.8
    miss_probability: float = 1e-6
    max_index_bytes: int = 64 << 20


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``containment`` and ``matches`` per row of ``docs``.

    ``items`` must have an integer ``item_id`` and a ``text``. ``matches`` lists the ``item_id`` and
    ``containment`` of every matched item, sorted by id, and ``containment`` is their maximum, or 0.
    Texts that are null or have no words never match, on either side. Duplicate items count once,
    duplicate documents each get a row, and null ids are preserved. If ``items`` is empty, all
    documents are clean; if ``docs`` is empty, so is the result.
    """
    matches = _find_leaks(docs, items, config).select(
        "key", F.explode("matches").alias("match")
    )
    matches_by_doc = matches.groupBy("key").agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )
    return join_lookup(
        docs.select(document_key()), matches_by_doc, ["key"], "left"
    ).select(
        "key.doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return drop_keys(docs, _find_leaks(docs, items, config))


def _find_leaks(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``key`` and ``matches`` for the contaminated documents found in each pass."""
    items = items.select(
        F.col("item_id").cast("long"), document_text().alias("text")
    ).distinct()
    index_bytes = items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    num_passes = -(-index_bytes // config.max_index_bytes)
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes))
    results = [
        _search_pass(docs, items.filter(shard == shard_id), config)
        for shard_id in range(num_passes)
    ]
    return reduce(DataFrame.union, results)


def _search_pass(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    table = items.toArrow()
    item_texts = _normalize_texts(table["text"].combine_chunks())
    index = (
        table["item_id"].to_pylist(),
        item_texts.to_pylist(),
        _index_items_by_width(item_texts, config),
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def match_batch(texts: pa.Array) -> pa.Array:
        return _match_items(_normalize_texts(texts), *broadcast_index.value, config)

    matches = map_texts(
        match_batch,
        document_text(),
        "array<struct<item_id: long, containment: double>>",
    )
    doc_matches = docs.select(
        document_key(), F.explode_outer(F.array(matches)).alias("matches")
    )
    contaminated_docs = stored(doc_matches.filter(F.size("matches") > 0))
    broadcast_index.unpersist()
    return contaminated_docs


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize texts and add spaces around each character of scripts without word separators."""
    return pc.replace_substring_regex(
        normalize_texts(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )


def _hash_multipliers(num_bands: int) -> np.ndarray:
    """Return one odd multiplier per band; multiplying by an odd number permutes 64-bit hashes."""
    return np.random.PCG64(0).random_raw(num_bands) | np.uint64(1)


def _index_items_by_width(
    item_texts: pa.Array, config: ContaminationConfig
) -> dict[int, dict]:
    """Build the LSH partitions for the items, keyed by shingle width in words."""
    words = split_words(item_texts)
    widths = np.minimum(np.bincount(words.rows), config.shingle_words)
    partitions_by_width = {}
    for width in np.unique(widths[widths > 0]).tolist():
        hashes, rows = shingle_hashes(words, width)
        width_mask = widths[rows] == width
        partitions_by_width[width] = _build_lsh_partitions(
            hashes[width_mask], rows[width_mask], config
        )
    return partitions_by_width


def _build_lsh_partitions(
    hashes: np.ndarray, rows: np.ndarray, config: ContaminationConfig
) -> dict[int, tuple]:
    """Map each window size to its prefilter, sorted MinHashes per band, and their item indices."""
    items, starts = np.unique(rows, return_index=True)
    items_by_window = defaultdict(dict)
    for item, item_hashes in zip(items, map(np.unique, np.split(hashes, starts[1:]))):
        items_by_window[1 << (len(item_hashes) - 1).bit_length()][item] = item_hashes

    partitions = {}
    for window_size, shingle_sets in sorted(items_by_window.items()):
        num_bands = max(
            bands_needed(size, window_size, config.containment, config.miss_probability)
            for size in set(map(len, shingle_sets.values()))
        )
        multipliers = _hash_multipliers(num_bands)[:, None]
        signatures = np.stack(
            [
                (multipliers * item_hashes).min(axis=1)
                for item_hashes in shingle_sets.values()
            ],
            axis=1,
        )
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[signatures.view(np.int64) & _PREFILTER_MASK] = True
        item_indices = np.array(list(shingle_sets))[signatures.argsort(axis=1)]
        partitions[window_size] = (prefilter, np.sort(signatures, axis=1), item_indices)
    return partitions


def _find_candidate_windows(
    hashes: np.ndarray, partitions: dict[int, tuple]
) -> set[tuple[int, int, int]]:
    """Return ``(start, size, item)`` for each window that collides with an item in any band."""
    candidates = set()
    num_bands = max(
        (len(signatures) for _, signatures, _ in partitions.values()), default=0
    )
    padded = np.pad(hashes, (0, -len(hashes) % max(partitions, default=1)), "edge")
    for band, multiplier in enumerate(_hash_multipliers(num_bands)):
        minhashes, size = padded * multiplier, 1
        for window_size, (prefilter, signatures, item_indices) in partitions.items():
            while size < window_size:
                minhashes = np.minimum(minhashes[::2], minhashes[1::2])
                size = 2 * size
            if band < len(signatures):
                hits = np.flatnonzero(
                    prefilter[minhashes.view(np.int64) & _PREFILTER_MASK]
                )
                lower_bounds = np.searchsorted(
                    signatures[band], minhashes[hits], "left"
                )
                counts = (
                    np.searchsorted(signatures[band], minhashes[hits], "right")
                    - lower_bounds
                )
                starts = np.repeat(hits * size, counts)
                items = item_indices[band][concat_ranges(lower_bounds, counts)]
                candidates.update(
                    zip(starts.tolist(), [size] * len(items), items.tolist())
                )
    return candidates


def _match_items(
    texts: pa.Array,
    item_ids: list,
    item_texts: list[str],
    partitions_by_width: dict,
    config: ContaminationConfig,
) -> pa.Array:
    """Return the items found in each text. A window that spans texts makes them all candidates."""
    words = split_words(texts)
    candidates = defaultdict(set)
    for width, partitions in partitions_by_width.items():
        hashes, rows = shingle_hashes(words, width)
        for start, size, item in _find_candidate_windows(hashes, partitions):
            for row in set(rows[start : start + size].tolist()):
                candidates[row, width].add(item)

    matches = [[] for _ in range(len(texts))]
    for (row, width), items in candidates.items():
        shingles_by_item = {
            item: set(_iter_shingles(item_texts[item], width)) for item in items
        }
        doc_shingles = _iter_shingles(texts[row].as_py(), width)
        matched_shingles = (
            set().union(*shingles_by_item.values()).intersection(doc_shingles)
        )
        for item, item_shingles in shingles_by_item.items():
            overlap = len(item_shingles & matched_shingles)
            if overlap >= min_shared_shingles(len(item_shingles), config.containment):
                matches[row].append((item_ids[item], overlap / len(item_shingles)))
    return pa.array(matches, _MATCHES_TYPE)


def _iter_shingles(text: str, width: int) -> Iterator[tuple[str, ...]]:
    """Iterate lazily over shingles of ``width`` words to limit memory use on long texts."""
    word_iters = tee(map(re.Match.group, re.finditer("[^ ]+", text)), width)
    return zip(
        *(islice(words, offset, None) for offset, words in enumerate(word_iters))
    )
