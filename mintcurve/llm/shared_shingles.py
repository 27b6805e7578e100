"""Find the shingles shared between documents, along with their document frequencies.

A corpus has about as many shingles as words, and most occur once. They are therefore shuffled as
packed arrays, about ten bytes per shingle, and only shared shingles are expanded into rows. Each
block of documents sends a shingle to its hash bucket once, with a partial count. The block's other
postings for that shingle are secondary: they are bucketed by document and joined to the total
afterwards, so a common shingle does not cause bucket skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.llm.documents import KEY_TYPE, document_key, document_text, stored
from mintcurve.llm.words import block_slices, byte_lengths, shingle_hashes, split_words
from mintcurve.operators.joins import join_lookup

_TEXT_BYTES_PER_BUCKET = 4 << 20

# "holders" stores document indices within a block, which has fewer than 2**16 documents.
_PACKED_DTYPES = {"shingles": np.int64, "holders": np.uint16, "counts": np.uint16}

# Both tables mix document index rows (one per document, with its key and size) and shingle rows.
_DOC_INDEX_SCHEMA = f"number long, key {KEY_TYPE}, size long"
_SHINGLE_BATCH_SCHEMA = (
    f"bucket int, {_DOC_INDEX_SCHEMA}, shingles binary, holders binary, counts binary"
)
_SHINGLE_COUNT_SCHEMA = (
    f"{_DOC_INDEX_SCHEMA}, shingle long, frequency long, has_riders boolean"
)


def find_shared_shingles(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Build a document index and a table of shared shingles in one pass over the texts.

    The index has a unique ``number``, the ``key`` and the shingle set ``size`` for each input row.
    The second table has ``number``, ``shingle`` and ``frequency`` for shingles in two or more rows.
    A shingle is the 64-bit hash of ``width`` ASCII-lowercased words; a text with fewer words
    produces a single shingle from all of them.
    """
    text_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    )
    # Buckets are equally sized, so round-robin assignment balances tasks better than hashing.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * (
        text_bytes // (num_partitions * _TEXT_BYTES_PER_BUCKET) + 1
    )

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in block_slices(byte_lengths(batch["text"])):
                yield from _bucket_shingles(
                    batch[block_slice], width, num_buckets
                ).to_batches()

    # Sort so that a retried task produces the same numbers and blocks regardless of input order.
    texts = docs.select(document_key(), document_text().alias("text"))
    numbered = texts.sortWithinPartitions("key.text_hash", "key").withColumn(
        "number", F.monotonically_increasing_id()
    )
    packed = numbered.mapInArrow(pack_shingles, _SHINGLE_BATCH_SCHEMA).repartitionById(
        num_partitions, "bucket"
    )
    counts = stored(
        packed.groupBy("bucket").applyInArrow(
            _count_bucket_shingles, _SHINGLE_COUNT_SCHEMA
        )
    )

    doc_index = counts.filter(F.col("size").isNotNull()).select("number", "key", "size")
    primary_postings = counts.filter(F.col("frequency") > 0).select(
        "number", "shingle", "frequency"
    )
    secondary_postings = counts.filter(F.col("frequency") == 0).select(
        "number", "shingle"
    )
    frequencies = counts.filter("has_riders").select("shingle", "frequency")
    return doc_index, primary_postings.unionByName(
        join_lookup(secondary_postings, frequencies, ["shingle"])
    )


def _bucket_shingles(block: pa.RecordBatch, width: int, num_buckets: int) -> pa.Table:
    """Return the block's document index rows and one packed shingle row per non-empty bucket."""
    hashes, row_indices = shingle_hashes(
        split_words(pc.ascii_lower(block["text"])), width, True
    )
    unique_hashes, codes = np.unique(hashes.view(np.int64), return_inverse=True)
    postings = np.sort(codes * len(block) + row_indices)
    codes, doc_offsets = np.divmod(
        postings[np.diff(postings, prepend=-1) != 0], len(block)
    )
    is_primary = np.diff(codes, prepend=-1) != 0
    values = (unique_hashes[codes], doc_offsets, np.bincount(codes)[codes] * is_primary)

    doc_hashes = block["key"].field("text_hash").to_numpy() ^ block["number"].to_numpy()
    bucket = (
        np.where(is_primary, unique_hashes[codes], doc_hashes[doc_offsets])
        % num_buckets
    )
    order = np.argsort(bucket.astype(np.min_scalar_type(num_buckets)), kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    packed = {
        "bucket": bucket[order[starts]].astype(np.int32),
        "number": pa.repeat(block["number"][0], len(starts)),
        **{
            name: _to_binary_array(column[order].astype(dtype), starts)
            for (name, dtype), column in zip(_PACKED_DTYPES.items(), values)
        },
    }
    doc_index = {
        "bucket": (doc_hashes % num_buckets).astype(np.int32),
        "number": block["number"],
        "key": block["key"],
        "size": np.bincount(doc_offsets, minlength=len(block)),
    }
    return pa.concat_tables(
        [pa.table(doc_index), pa.table(packed)], promote_options="default"
    )


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` into an Arrow binary array with one element per slice."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _count_bucket_shingles(bucket: pa.Table) -> pa.Table:
    """Return a bucket's document index rows, shared shingles and secondary postings.

    Secondary postings have frequency 0. ``has_riders`` flags the one row per shingle that supplies
    their total.
    """
    packed = bucket.filter(bucket["size"].is_null())
    shingles, doc_offsets, counts = (
        np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    lengths = byte_lengths(packed["shingles"]) // shingles.itemsize
    doc_numbers = np.repeat(packed["number"].to_numpy(), lengths) + doc_offsets

    codes = np.unique(shingles, return_inverse=True)[1]
    frequencies = np.bincount(codes, counts).astype(np.int64)[codes] * (counts > 0)
    multi_doc_indices = np.flatnonzero(counts > 1)
    has_secondary = np.zeros(len(codes), bool)
    has_secondary[
        multi_doc_indices[np.unique(codes[multi_doc_indices], return_index=True)[1]]
    ] = True

    shared_indices = np.flatnonzero(frequencies != 1)
    shared_indices = shared_indices[np.argsort(codes[shared_indices])]
    columns = [
        column[shared_indices]
        for column in (doc_numbers, shingles, frequencies, has_secondary)
    ]
    shared = pa.table(columns, ["number", "shingle", "frequency", "has_riders"])
    doc_index = bucket.select(["number", "key", "size"]).filter(
        bucket["size"].is_valid()
    )
    return pa.concat_tables([doc_index, shared], promote_options="default")
