"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and each distinct chunk gets an identifier that is
verified against its bytes. A text's manifest (the ``recipe`` column) lists its chunk identifiers,
so two texts are equal if and only if their manifests are. Chunks are shuffled once, after map-side
deduplication; later stages shuffle only manifests. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintcurve.llm.documents import document_key, deduplicate_by_keys, stored
from mintcurve.operators.joins import join_lookup


def content_defined_chunks(
    text: Column, min_chars: int = 512, max_chars: int = 4096
) -> Column:
    """Split ``text`` into an ordered array of chunks. An empty text has no chunks.

    A chunk ends at the first anchor at or after ``min_chars``, or at ``max_chars`` if none is
    found. An anchor is a line or sentence ending whose sixth following character is whitespace.
    Anchors are about as sparse as chunk boundaries, so boundaries realign soon after an insertion.
    """
    if not 0 < min_chars <= max_chars:
        raise ValueError("chunk sizes must be positive, the least one first")
    anchor_pattern = rf".{{{min_chars - 1},{max_chars - 1}}}?[\n.!?](?=.{{5}}\s)"
    return F.regexp_extract_all(
        text, F.lit(rf"(?s){anchor_pattern}|.{{1,{max_chars}}}+"), 0
    )


def exact_duplicates(
    docs: DataFrame,
    carry: Mapping[str, Column] | None = None,
    chunker: Callable[[Column], Column] = content_defined_chunks,
    chunk_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` per row of ``docs``.

    Texts are compared in full without normalization, and null is treated as empty. Each duplicate
    group keeps the row with the largest id; a null id is kept only if the group has no other id.
    Duplicate rows all count toward ``group_size``, and exactly one row per group is ``kept``. Empty
    input gives empty output. ``carry`` maps names to expressions over ``docs`` that are passed
    through in the ``carried`` struct. The result is correct even if ``chunk_hash`` has collisions.
    """
    passthrough = (
        F.struct(*(value.alias(name) for name, value in carry.items()))
        if carry
        else None
    )
    manifests = _build_chunk_manifests(docs, passthrough, chunker, chunk_hash)
    groups = join_lookup(manifests, _select_canonical_docs(manifests), ["recipe"])
    exploded = groups.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded.select(
        F.col("member.doc_id").alias("doc_id"),
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("member") == F.col("keeper")) & (F.col("copy") == 1)).alias("kept"),
        *(["member.carried"] if carry else []),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` keeps, preserving all columns."""
    manifests = _build_chunk_manifests(docs, None, content_defined_chunks, F.xxhash64)
    return deduplicate_by_keys(
        docs, _select_canonical_docs(manifests).select("keeper.key")
    )


def _build_chunk_manifests(
    docs: DataFrame,
    passthrough: Column | None,
    chunker: Callable[[Column], Column],
    chunk_hash: Callable[[Column], Column],
) -> DataFrame:
    """Return each row as a ``member`` with its manifest (``recipe``) and row count (``copies``).

    Copies are counted per input partition, so no downstream task has to explode a count into more
    rows than a single task has read.
    """
    key = document_key()
    extra_fields = [] if passthrough is None else [passthrough.alias("carried")]
    partition_id = F.spark_partition_id().alias("task")
    texts = docs.select(
        F.struct(key["doc_id"].alias("doc_id"), key, partition_id, *extra_fields).alias(
            "member"
        ),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    chunks = texts.select(
        "member", F.posexplode_outer(chunker(F.col("text"))).alias("position", "chunk")
    ).withColumn("digest", chunk_hash(F.col("chunk")))
    chunks_with_variants = join_lookup(
        chunks, _find_hash_collisions(chunks), ["digest", "chunk"], "left"
    )
    manifest_entry = F.struct(
        "position", "digest", F.coalesce("variant", F.lit(0)).alias("variant")
    )
    return stored(
        chunks_with_variants.groupBy("member").agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("copies"),
            F.sort_array(F.collect_set(manifest_entry)).alias("recipe"),
        )
    )


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Return chunks whose digest collides with a lower-sorting chunk, with a 1-based ``variant``.

    A chunk is identified by its digest and its variant, which is 0 for all other chunks. Chunks are
    compared by their bytes, and only those with a colliding digest are ranked.
    """
    non_null_chunks = chunks.filter(F.col("chunk").isNotNull()).select(
        "digest", "chunk"
    )
    colliding_digests = stored(
        non_null_chunks.distinct().groupBy("digest").count().filter(F.col("count") > 1)
    )
    colliding_chunks = non_null_chunks.join(
        colliding_digests, "digest", "left_semi"
    ).distinct()
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("chunk")) - 1
    return stored(
        colliding_chunks.withColumn("variant", variant).filter(F.col("variant") > 0)
    )


def _select_canonical_docs(manifests: DataFrame) -> DataFrame:
    return manifests.groupBy("recipe").agg(
        F.max("member").alias("keeper"), F.sum("copies").alias("group_size")
    )
