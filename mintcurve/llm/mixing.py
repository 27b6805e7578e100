"""Weighted source mixing using Pareto order sampling (Rosén, 1997).

A source upsampled to 2.4 times its size contributes two copies of every document. The remaining 0.4
is sampled without replacement: documents are ranked by the odds of a uniform random number divided
by their inclusion odds, and the lowest ranks are selected. Like the target, the sample size is
measured in words. If the next document exceeds the remaining word budget, later-ranked documents
top up the sample. Each source therefore misses its target by at most half a document, and usually
by half of a short one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintcurve.llm.documents import document_id, document_key, document_text, stored
from mintcurve.llm.words import count_words, map_texts
from mintcurve.operators.joins import join_lookup

# Rank bands per source. Words are summed per band, so only bands at the cutoff need sorting.
_RANK_BANDS = 8192
# Number of documents, starting at the cutoff, kept as candidates to top up the sample.
_RESERVES = 256


def cycling_weights(cycle: Sequence[float]) -> Callable[[Column], Column]:
    """Return a weight function that repeats ``cycle`` over sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(
            F.lit([float(weight) for weight in cycle]), source_index % len(cycle)
        )

    return get_weight


def named_weights(
    weights: Mapping[str, float], default: float = 0
) -> Callable[[Column], Column]:
    """Return a weight lookup by source name. Unlisted and null sources get ``default``."""

    def get_weight(source: Column) -> Column:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([*map(float, weights.values())])
        )
        return F.coalesce(F.try_element_at(weight_map, source), F.lit(float(default)))

    return get_weight


@dataclass(frozen=True)
class Mixture:
    """Configuration for source mixing.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weights``. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed to
    the other sources. Within a source, a document's inclusion odds are proportional to
    ``priority(size)``, which must be positive. The default downweights short fragments without
    strongly favouring very long documents.
    """

    weights: Callable[[Column], Column]
    budget: float = 1.0
    max_copies: int = 3
    priority: Callable[[Column], Column] = F.log1p
    seed: int = 0


def allocate_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the number of copies of each row of ``docs``, which must have a ``source`` column.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``taken`` words, ``source``
    and ``copies``. Null is treated as a separate source. Null and blank texts have size 0 and are
    never selected. The random value depends only on seed, id and text, so sampling is deterministic
    and null ids are sampled like any other. Duplicate rows all count towards the totals and get
    the same number of copies. Empty input gives empty output.
    """
    doc_sizes = stored(docs.select(document_id(), *_sampling_columns(mixture)))
    allocated = _with_copies(
        doc_sizes, _build_sampling_plan(doc_sizes, mixture), mixture
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return allocated.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "origin.source",
        "copies",
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample ``docs``, emitting each full row once per copy from :func:`allocate_copies`."""
    plan = _build_sampling_plan(
        stored(docs.select(*_sampling_columns(mixture))), mixture
    )
    nested_docs = docs.select(F.struct("*").alias("row"), *_sampling_columns(mixture))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        _with_copies(nested_docs, plan, mixture).select("row", repeats).select("row.*")
    )


def _sampling_columns(mixture: Mixture) -> list[Column]:
    """Return the source struct (a null-safe join key), word count and a uniform value in (0, 1)."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), document_key()), 12
    )
    return [
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        map_texts(count_words, document_text(), "long").alias("size"),
        ((hash_bits + 0.5) / float(1 << 52)).alias("draw"),
    ]


def _sampling_rank(mixture: Mixture) -> Column:
    """Return the Pareto rank: random odds over inclusion odds, up to a per-source constant factor."""
    return F.try_divide(
        F.col("draw") / (1 - F.col("draw")), mixture.priority(F.col("size"))
    )


def _with_copies(doc_sizes: DataFrame, plan: DataFrame, mixture: Mixture) -> DataFrame:
    rank = _sampling_rank(mixture)
    is_sampled = (rank <= F.col("last_rank")) | F.array_contains("stand_ins", rank)
    extra_copy = F.coalesce(is_sampled, F.lit(False)).cast("long")
    copies = F.when(F.col("size") > 0, F.col("whole_copies") + extra_copy).otherwise(0)
    return join_lookup(doc_sizes, plan, ["origin"]).withColumn("copies", copies)


def _build_sampling_plan(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the target, ``whole_copies`` and sampled ranks for each source."""
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = stored(_allocate_targets(source_sizes, mixture))
    ranked = doc_sizes.filter(F.col("size") > 0).withColumn(
        "rank", _sampling_rank(mixture)
    )
    return stored(
        targets.join(_select_sampled_ranks(ranked, targets), "origin", "left")
    )


def _allocate_targets(source_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the word budget by weight, subject to per-source caps (water-filling).

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming all earlier
    ones are capped gives a candidate level, in words per unit weight, for the rest. The maximum is
    the true level. The unpartitioned windows process only one row per source.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * mixture.max_copies
    cap_order = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "origin")
    preceding = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    global_window = Window.partitionBy()

    def get_remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(global_window) - F.coalesce(
            F.sum(used).over(preceding), F.lit(0)
        )

    level = F.try_divide(
        get_remaining(size * mixture.budget, cap), get_remaining(weight, weight)
    )
    uncapped_target = F.coalesce(
        weight * F.max("level").over(global_window), F.lit(0.0)
    )
    whole_copies = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
    return (
        source_sizes.withColumn("weight", mixture.weights(F.col("origin.source")))
        .withColumn("level", F.when(weight > 0, level))
        .select(
            "origin",
            "source_size",
            F.least(cap.cast("double"), uncapped_target).alias("target"),
        )
        .withColumn("whole_copies", whole_copies)
        .withColumn("sample_size", F.col("target") - F.col("whole_copies") * size)
    )


def _select_sampled_ranks(ranked: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's inclusive rank cutoff (``last_rank``) and top-up ranks (``stand_ins``)."""

    def sum_preceding(value: Column, order_col: str) -> Column:
        return (
            F.sum(value).over(Window.partitionBy("origin").orderBy(order_col)) - value
        )

    words, remaining = F.col("words"), F.col("wanted")
    fits = words <= remaining
    banded = ranked.withColumn(
        "band", F.floor(_RANK_BANDS * (1 - 1 / (1 + F.col("rank"))))
    )
    bands = stored(
        banded.groupBy("origin", "band")
        .agg(
            F.sum("size").alias("words"),
            F.max("rank").alias("rank"),
            F.count("*").alias("rows"),
        )
        .join(targets.select("origin", "sample_size"), "origin")
        .withColumn("wanted", F.col("sample_size") - sum_preceding(words, "band"))
        .withColumn(
            "spare",
            sum_preceding(F.when(remaining < 0, F.col("rows")).otherwise(0), "band"),
        )
        .filter(F.col("spare") < _RESERVES)
    )
    boundary_ranks = (
        join_lookup(
            banded,
            bands.filter(~fits).select("origin", "band", remaining),
            ["origin", "band"],
        )
        .groupBy("origin", "rank", remaining)
        .agg(F.sum("size").alias("words"))
        .withColumn("wanted", F.max(remaining).over(Window.partitionBy("origin")))
        .withColumn("wanted", remaining - sum_preceding(words, "rank"))
        .withColumn("spare", sum_preceding((~fits).cast("int"), "rank"))
        .filter(F.col("spare") < _RESERVES)
    )
    by_source = (
        bands.filter(fits)
        .unionByName(boundary_ranks, allowMissingColumns=True)
        .groupBy("origin")
    )
    return by_source.agg(
        F.max(F.when(fits, F.col("rank"))).alias("last_rank"),
        F.max(F.when(~fits, remaining)).alias("gap"),
        F.sort_array(F.collect_list(F.when(~fits, F.struct("rank", "words")))).alias(
            "reserves"
        ),
    ).select(
        "origin",
        "last_rank",
        _select_top_up_ranks(F.col("reserves"), F.col("gap")).alias("stand_ins"),
    )


def _select_top_up_ranks(candidates: Column, shortfall: Column) -> Column:
    """Return the ranks of the ``candidates`` selected to fill a ``shortfall`` in words.

    Candidates are added greedily in rank order if they fit. The shortest remaining one is then
    added if that brings the total closer to the target.
    """

    def make_state(missing: Column, ranks: Column) -> Column:
        return F.struct(missing.alias("missing"), ranks.alias("ranks"))

    def add_if_fits(acc: Column, candidate: Column) -> Column:
        updated = make_state(
            acc.missing - candidate.words, F.array_append(acc.ranks, candidate.rank)
        )
        return F.when(candidate.words <= acc.missing, updated).otherwise(acc)

    def finalize(acc: Column) -> Column:
        unselected = F.filter(
            candidates, lambda candidate: ~F.array_contains(acc.ranks, candidate.rank)
        )
        min_words = F.array_min(unselected.words)
        rank = F.get(
            F.filter(unselected, lambda candidate: candidate.words == min_words).rank, 0
        )
        reduces_error = min_words < 2 * acc.missing
        return F.when(reduces_error, F.array_append(acc.ranks, rank)).otherwise(
            acc.ranks
        )

    return F.aggregate(
        candidates,
        make_state(shortfall, F.array().cast("array<double>")),
        add_if_fits,
        finalize,
    )
