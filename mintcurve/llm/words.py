"""Vectorised tokenisation and shingling for blocks of texts. These helpers run on executors."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that a block of empty texts is bounded too.
_ROW_BYTES = 256
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TokenizedBlock(NamedTuple):
    """A block's words in order, each stored as a ``vocabulary`` index and a source row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def block_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Group rows of the given byte sizes into slices of about ``BLOCK_BYTES``. No row is split."""
    row_sizes = sizes.astype(np.int64) + _ROW_BYTES
    block_ids = (np.cumsum(row_sizes) - row_sizes) // BLOCK_BYTES
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text. Texts must be non-null."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated UTF-8 bytes of all texts."""
    large_strings = texts.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [large_strings.offset, large_strings.offset + len(large_strings)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array], texts: Column, return_type: str
) -> Column:
    """Apply ``function`` to non-null texts one block at a time to bound memory usage."""

    @F.arrow_udf(return_type)
    def apply_by_block(batch: pa.Array) -> pa.Array:
        slices = block_slices(byte_lengths(batch))
        return pa.concat_arrays(
            [function(batch[block_slice]) for block_slice in slices]
        )

    return apply_by_block(texts)


def normalize_texts(texts: pa.Array, allowed_chars: str = r"\pL\pM\pN") -> pa.Array:
    """Lowercase texts and collapse runs outside the regex class ``allowed_chars`` to one space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), f"[^{allowed_chars}]{{2,}}|[^{allowed_chars} ]", " "
    )


def split_words(texts: pa.Array) -> TokenizedBlock:
    """Split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (byte_lengths(encoded.dictionary) > 0)[codes]
    row_indices = pc.list_parent_indices(tokens).to_numpy()
    return TokenizedBlock(encoded.dictionary, codes[is_word], row_indices[is_word])


def word_starts(texts: pa.Array) -> np.ndarray:
    """Return the byte offset in :func:`utf8_bytes` of each word from :func:`split_words`."""
    data = utf8_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_boundary = np.append(True, is_space)
    after_boundary[np.cumsum(byte_lengths(texts))] = True
    return np.flatnonzero(after_boundary[:-1] & ~is_space)


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text without materialising them."""
    cumulative_counts = np.searchsorted(
        word_starts(texts), np.cumsum(byte_lengths(texts))
    )
    return pa.array(np.diff(cumulative_counts, prepend=0), pa.int64())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * _GOLDEN_RATIO
    return (mixed ^ (mixed >> np.uint64(32))) + second


def shingle_hashes(
    words: TokenizedBlock, width: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each ``width``-word shingle, in order and with duplicates.

    With ``keep_short``, a text with fewer words produces a single shingle from all of them.
    """
    num_words = len(words.codes)
    hashes = np.append(
        hash_strings(words.vocabulary)[words.codes], np.zeros(width, np.uint64)
    )
    row_indices = np.append(words.rows, np.full(width, -1))
    shingles = np.zeros(num_words, np.uint64)
    for offset in range(width):
        is_valid = row_indices[offset : offset + num_words] == words.rows
        shingles = chain_hashes(
            shingles, hashes[offset : offset + num_words] * is_valid
        )
    if keep_short:
        is_valid |= np.diff(words.rows, prepend=-1) != 0
    return shingles[is_valid], words.rows[is_valid]
