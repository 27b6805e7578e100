"""An exact Jaccard self-join of shingle sets using grouped prefix filtering (Bouros et al., 2012).

Shingles are sorted by ascending frequency. Two sets can only be similar if their prefixes (their
first few shingles) overlap. Documents with the same size and prefix form a group, group pairs are
filtered, and only the members of the remaining candidate pairs are verified.

Two further optimizations keep large duplicate clusters cheap. Documents that differ at most in
shingles unique to them are collapsed into one representative profile. Groups are also batched into
size-bounded blocks (``pack``): Spark joins blocks on their prefixes, and a task processes a block
pair and returns a spanning forest and link counts, never the matching pairs themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintcurve.llm.components import connected_components
from mintcurve.llm.documents import deduplicate_by_keys, stored
from mintcurve.llm.shared_shingles import find_shared_shingles
from mintcurve.operators.joins import join_lookup

_SHINGLES_PER_PRODUCT = 8192


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity criteria and block size limits for the Jaccard self-join.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. Words are split on ASCII whitespace, with A-Z lowercased.
    A text with fewer words is treated as a single shingle. A block is limited to roughly
    ``pack_documents`` documents or ``pack_shingles`` shingles; both limits bound task memory and
    do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    pack_documents: int = 256
    pack_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def suffices(self, overlap: Column | np.ndarray, total_size: Column | np.ndarray):
        """Check if ``overlap`` meets the threshold for two sets with a combined ``total_size``."""
        numerator, denominator = self.ratio
        return denominator * overlap >= numerator * (total_size - overlap)


def jaccard_components(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per row of ``docs``.

    ``component_id`` is the minimum id in the row's connected component, including its own, and
    ``n_links`` counts the other rows it is directly linked to. Texts are never truncated. A text
    that is null or has no words has no shingles and no links. Every row is a separate document:
    duplicate rows are linked to each other, and sharing an id does not create a link. A component's
    id is null only if all of its ids are null. Empty input gives empty output.
    """
    return _compute_components(docs, config).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first_key.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the minimum-id row of each of the :func:`jaccard_components`, preserving all columns.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    return deduplicate_by_keys(
        docs,
        _compute_components(docs, config).filter(F.col("key") == F.col("first_key")),
    )


def _compute_components(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each row's ``key``, ``size`` and ``n_links``, and its component's ``first_key``."""
    doc_index, shared_shingles = find_shared_shingles(docs, config.shingle_words)
    profiles = stored(_build_shingle_profiles(doc_index, shared_shingles, config))
    unique_profiles = stored(_deduplicate_profiles(profiles, config))
    block_results = stored(
        _verify_block_pairs(stored(_build_blocks(unique_profiles, config)), config)
    )
    profile_components = stored(
        _resolve_profile_components(unique_profiles, block_results, config)
    )
    members = join_lookup(
        profiles.select("number", "profile"), profile_components, ["profile"]
    )
    return doc_index.join(members, "number", "left").select(
        "key",
        "size",
        F.coalesce("first_key", "key").alias("first_key"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _build_shingle_profiles(
    doc_index: DataFrame, shared_shingles: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Collect shared ``shingles``, rarest first, for documents that could meet the threshold."""
    numerator, denominator = config.ratio
    sorted_shingles = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
        "shingle"
    ]
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "size", "shingles") for seed in range(2))
    )
    return (
        shared_shingles.repartition("number")
        .groupBy("number")
        .agg(sorted_shingles.alias("shingles"), F.count("*").alias("shared"))
        .join(doc_index, "number")
        .filter(denominator * F.col("shared") >= numerator * F.col("size"))
        .withColumn("profile", digest)
    )


def _deduplicate_profiles(profiles: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return one row per ``profile``, with its row count (``copies``), ``group`` and ``anchor``.

    Unshared shingles are the rarest, so they fill the start of a prefix; the remainder is the first
    ``prefix_length`` shared shingles. ``anchor`` is the blocking key: a MinHash of the rarer half,
    which tends to match for near duplicates but not for documents that only share boilerplate.
    """
    numerator, denominator = config.ratio
    min_overlap = F.expr(f"({numerator} * size + {denominator - 1}) div {denominator}")
    prefix = F.slice("shingles", 1, F.col("prefix_length"))
    rarer_half = F.slice("shingles", 1, F.expr("(shared + 1) div 2").cast("int"))
    return (
        profiles.groupBy("profile", "size", "shared")
        .agg(
            F.min("number").alias("number"),
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
        .withColumn("prefix_length", (F.col("shared") - min_overlap + 1).cast("int"))
        .withColumns(
            {"group": F.xxhash64("size", prefix), "anchor": F.array_min(rarer_half)}
        )
    )


def _build_blocks(unique_profiles: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Collect the ``members`` of each block. An anchor's groups are hash-partitioned across as many
    blocks as they need, and a group is salted only if it exceeds one block by itself.
    """
    load = F.greatest(
        F.lit(1 / config.pack_documents), F.col("shared") / config.pack_shingles
    )
    groups = unique_profiles.groupBy("anchor", "group").agg(
        F.sum(load.cast("decimal(24,12)")).alias("load")
    )
    anchors = groups.groupBy("anchor").agg(F.ceil(F.sum("load")).alias("slots"))
    skewed_groups = stored(
        join_lookup(groups, anchors.filter(F.col("slots") > 1), ["anchor"])
    )
    salt = F.pmod(F.xxhash64("number"), F.ceil("load").cast("long"))
    bucket = F.pmod(F.shiftright("group", 1) + salt, F.col("slots").cast("long"))
    member = F.struct("number", "size", "copies", "prefix_length", "shingles")
    return (
        join_lookup(unique_profiles, skewed_groups, ["anchor", "group"], "left")
        .groupBy(F.xxhash64("anchor", bucket).alias("pack"))
        .agg(F.collect_list(member).alias("members"))
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return the block pairs (``pack`` < ``other``) that pass the prefix and positional filters.

    The overlap of two sets is bounded by the number of shingles left in either (``remains``),
    counting from their first common shingle.
    """
    members = blocks.select("pack", F.inline("members"))
    prefix = F.posexplode(F.slice("shingles", 1, F.col("prefix_length"))).alias(
        "place", "shingle"
    )
    postings = (
        members.select(
            "pack", "size", F.size("shingles").cast("long").alias("shared"), prefix
        )
        .groupBy("shingle", "pack")
        .agg(
            F.min("size").alias("size"),
            F.max(F.col("shared") - F.col("place")).alias("remains"),
        )
    )
    join_condition = (
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.pack") < F.col("b.pack"))
        & config.suffices(
            F.least("a.remains", "b.remains"), F.col("a.size") + F.col("b.size")
        )
    )
    pairs = postings.alias("a").join(postings.alias("b"), join_condition)
    return pairs.select("a.pack", F.col("b.pack").alias("other")).distinct()


def _verify_block_pairs(blocks: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each linked member's ``links`` count and local root (``least``) per block pair."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _join_blocks(
                    _Pack.of(left.values),
                    right.values and _Pack.of(right.values),
                    config,
                )
                for left, right in zip(batch["members"], batch["others"])
            ]
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), ["number", "least", "links"]
            )

    right_blocks = blocks.select(
        F.col("pack").alias("other"), F.col("members").alias("others")
    )
    pairs = stored(_find_candidate_block_pairs(blocks, config))
    cross_block_pairs = join_lookup(
        join_lookup(pairs, blocks, ["pack"]), right_blocks, ["other"]
    )
    self_join_blocks = blocks.filter(F.size("members") > 1)
    block_pairs = cross_block_pairs.unionByName(
        self_join_blocks, allowMissingColumns=True
    ).select("members", "others")
    return block_pairs.mapInArrow(verify_pairs, "number long, least long, links long")


def _resolve_profile_components(
    unique_profiles: DataFrame, block_results: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return each linked profile's per-document ``n_links`` and its component's ``first_key``."""
    roots = connected_components(
        block_results.select("number", "least").toDF("left", "right")
    )
    link_counts = block_results.groupBy("number").agg(F.sum("links").alias("links"))
    intra_profile_links = F.when(
        config.suffices(F.col("shared"), 2 * F.col("size")), F.col("copies") - 1
    )
    linked_profiles = stored(
        unique_profiles.join(link_counts, "number", "left")
        .join(roots.withColumnRenamed("node", "number"), "number", "left")
        .withColumn(
            "n_links", F.coalesce("links", F.lit(0)) + intra_profile_links.otherwise(0)
        )
        .filter(F.col("n_links") > 0)
        .select("profile", "key", "n_links", F.coalesce("root", "number").alias("root"))
    )
    min_keys = linked_profiles.groupBy("root").agg(F.min("key").alias("first_key"))
    return join_lookup(linked_profiles, min_keys, ["root"]).select(
        "profile", "first_key", "n_links"
    )


class _Pack(NamedTuple):
    """An in-memory block: its members, their groups, and each group's first member (leader)."""

    numbers: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shingles: list[np.ndarray]
    groups: np.ndarray
    leaders: np.ndarray
    prefixes: list[np.ndarray]

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Pack":
        *columns, shingle_lists = members.flatten()
        numbers, sizes, copies, prefix_lengths = (
            column.to_numpy() for column in columns
        )
        shingles = list(shingle_lists.to_numpy(zero_copy_only=False))
        prefixes = [
            member_shingles[:length]
            for member_shingles, length in zip(shingles, prefix_lengths)
        ]
        group_ids: dict[tuple[int, bytes], int] = {}
        groups = [
            group_ids.setdefault((s, p.tobytes()), len(group_ids))
            for s, p in zip(sizes, prefixes)
        ]
        leaders = np.unique(groups, return_index=True)[1]
        group_prefixes = [prefixes[leader] for leader in leaders]
        return cls(
            numbers, sizes, copies, shingles, np.array(groups), leaders, group_prefixes
        )


def _join_blocks(
    left: _Pack, other: _Pack | None, config: JaccardJoinConfig
) -> np.ndarray:
    """Return three rows: linked member numbers, their minimum reachable numbers and link counts.

    If ``other`` is None, ``left`` is self-joined.
    """
    right = left if other is None else other
    candidates = _find_candidate_group_pairs(left, right, config)[
        np.ix_(left.groups, right.groups)
    ]
    if other is None:
        candidates = np.triu(candidates, 1)
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    if not len(rows):
        return np.zeros((3, 0), np.int64)
    overlaps = _intersection_sizes(
        [left.shingles[i] for i in rows], [right.shingles[j] for j in columns]
    )
    is_similar = config.suffices(
        overlaps, left.sizes[rows, None] + right.sizes[columns]
    )
    left_idx, right_idx = np.nonzero(is_similar & candidates[np.ix_(rows, columns)])
    left_idx = rows[left_idx]
    right_idx = columns[right_idx]

    numbers, nodes = np.unique(
        np.append(left.numbers, right.numbers), return_inverse=True
    )
    edges = np.stack([nodes[left_idx], nodes[len(left.numbers) + right_idx]])
    neighbor_copies = np.append(right.copies[right_idx], left.copies[left_idx])
    link_counts = np.bincount(edges.ravel(), neighbor_copies, len(numbers)).astype(
        np.int64
    )
    return np.stack(
        [numbers, numbers[_min_reachable_nodes(edges, len(numbers))], link_counts]
    )[:, link_counts > 0]


def _find_candidate_group_pairs(
    left: _Pack, right: _Pack, config: JaccardJoinConfig
) -> np.ndarray:
    """Flag group pairs with overlapping prefixes and enough shared shingles for their sizes."""
    shared_counts = (
        [len(block.shingles[i]) for i in block.leaders] for block in (left, right)
    )
    total_sizes = left.sizes[left.leaders, None] + right.sizes[right.leaders]
    passes_size_filter = config.suffices(np.minimum.outer(*shared_counts), total_sizes)
    return passes_size_filter & (_intersection_sizes(left.prefixes, right.prefixes) > 0)


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the pairwise intersection sizes between the sets in ``left`` and ``right``."""
    sets = [*left, *right]
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    codes = np.cumsum(np.append(False, values[order[1:]] != values[order[:-1]]))
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, codes[-1] + 1, _SHINGLES_PER_PRODUCT):
        batch = slice(*np.searchsorted(codes, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((len(sets), codes[batch][-1] - start + 1), np.float32)
        incidence[set_indices[batch], codes[batch] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps


def _min_reachable_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the minimum node in its connected component."""
    parents = np.arange(num_nodes)
    while ((roots := parents[edges])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
