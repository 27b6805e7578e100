"""Integrity audits of WARC file replicas using Merkle trees.

A tree's leaves are the hashed records of one file. Each internal node covers a fixed offset range
and hashes its children in order, so corruption changes only the nodes on the path to the root.
Replicas are compared at their roots, then level by level, descending only into mismatched nodes.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintcurve.llm.documents import stored
from mintcurve.llm.warc import hash_records


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 1 << 16,
    fan_out: int = 32,
) -> DataFrame:
    """Run :func:`audit_records` on two or more archive directories, keyed by replica name."""
    records = (
        hash_records(spark, directory).withColumn("replica", F.lit(name))
        for name, directory in replicas.items()
    )
    return audit_records(
        reduce(DataFrame.union, records), list(replicas), range_bytes, fan_out
    )


def audit_records(
    records: DataFrame,
    replicas: list[str],
    range_bytes: int = 1 << 16,
    fan_out: int = 32,
) -> DataFrame:
    """Compare hashed ``records`` across ``replicas`` and report mismatches by faulty replica.

    The output columns are ``archive``, ``replica``, ``root`` (the Merkle root in hex), ``status``,
    ``offset``, ``length`` and ``url``. Each replica of an archive has one ``intact`` row, or one
    row per fault:

    - ``unreadable``: the bytes at this offset are not a complete record;
    - ``missing``: another replica has a record at this offset and this one does not, as in a
      truncated, empty or absent file;
    - ``outvoted``: the record differs from the majority of readable records at this offset;
    - ``disputed``: readable records differ and none has a majority;
    - ``shifted``: records that occur exactly once in every replica are intact but not at the
      majority offset, e.g. after bytes were inserted or lost. Records shifted by the same distance
      are aggregated into one row, with the first record's offset and URL and their total length.

    The URL comes from any replica where the record is readable. Corruption that is identical in all
    replicas is not reported. Duplicate rows count once, and rows with a null archive or offset are
    ignored. Empty input gives empty output.
    """
    if len(set(replicas)) < 2 or fan_out < 2:
        raise ValueError(
            "an audit needs two replicas, and a tree two children per node"
        )
    columns = ["archive", "replica", "offset", "length", "digest", "readable", "url"]
    replica_records = records.filter(F.col("replica").isin(replicas)).select(*columns)
    leaves = stored(
        replica_records.dropna(subset=["archive", "offset"]).withColumn(
            "place", F.col("offset")
        )
    )

    max_offset = leaves.agg(F.max("offset")).first()[0] or 0
    widths = [range_bytes]
    while range_bytes * fan_out ** (len(widths) - 1) <= max_offset:
        widths.append(fan_out)
    levels = [leaves]
    for width in widths:
        levels.append(stored(_build_parent_level(levels[-1], width)))

    roots = candidates = levels.pop()
    for nodes, width in zip(reversed(levels), reversed(widths)):
        mismatched_parents = stored(_find_mismatches(candidates, len(set(replicas))))
        children = nodes.withColumn("parent", _parent_position(width))
        candidates = children.join(
            mismatched_parents, ["archive", "parent"], "left_semi"
        )

    displaced = stored(_find_displaced_records(candidates, len(set(replicas))))
    unshifted = candidates.join(displaced, ["archive", "digest"], "left_anti")
    return _build_audit_report(
        roots,
        _find_faulty_records(unshifted, sorted(set(replicas))).unionByName(
            _summarize_offset_shifts(displaced)
        ),
    )


def _parent_position(width: int) -> Column:
    return F.expr(f"place div {width:d}")


def _build_parent_level(nodes: DataFrame, width: int) -> DataFrame:
    """Build one parent node per ``width`` positions by hashing its children in order."""
    children = F.sort_array(F.collect_set(F.struct("place", "digest")))
    serialized = F.transform(
        children, lambda node: F.concat_ws(":", node.place, F.hex(node.digest))
    )
    digest = F.unhex(F.sha2(F.array_join(serialized, " "), 256))
    parents = nodes.groupBy(
        "archive", "replica", _parent_position(width).alias("parent")
    )
    return parents.agg(digest.alias("digest")).withColumnRenamed("parent", "place")


def _find_mismatches(nodes: DataFrame, replica_count: int) -> DataFrame:
    """Return the positions, as ``parent``, where any replica's digest differs or is missing."""
    digests_match = (F.count("digest") == replica_count) & (
        F.min("digest") == F.max("digest")
    )
    positions = nodes.groupBy("archive", F.col("place").alias("parent")).agg(
        digests_match.alias("agreed")
    )
    return positions.filter(~F.col("agreed")).drop("agreed")


def _find_displaced_records(leaves: DataFrame, replica_count: int) -> DataFrame:
    """Return the locations (``places``) of records found once per replica at differing offsets."""
    first_occurrence = F.min(F.struct("replica", "offset", "length", "url"))
    in_all_replicas = F.size("places") == replica_count
    return (
        leaves.filter(F.col("readable") & F.col("digest").isNotNull())
        .groupBy("archive", "digest", "replica")
        .agg(first_occurrence.alias("first"), F.max("offset").alias("last_offset"))
        .filter(F.col("first.offset") == F.col("last_offset"))
        .groupBy("archive", "digest")
        .agg(F.sort_array(F.collect_list("first")).alias("places"))
        .filter(in_all_replicas & (F.size(F.array_distinct("places.offset")) > 1))
    )


def _summarize_offset_shifts(displaced: DataFrame) -> DataFrame:
    """Aggregate records that are not at a majority offset by replica and shift distance."""
    distances = F.transform(
        "places.offset", lambda other_offset: other_offset - F.col("offset")
    )
    votes = F.size(F.filter("distances", lambda distance: distance == 0))
    return (
        displaced.select("archive", "places", F.inline("places"))
        .withColumn("distances", distances)
        .filter(2 * votes <= F.size("places"))
        .groupBy("archive", "replica", "distances")
        .agg(
            F.min(F.struct("offset", "url")).alias("first"),
            F.sum("length").alias("length"),
        )
        .select(
            "archive", "replica", F.lit("shifted").alias("status"), "first.*", "length"
        )
    )


def _find_faulty_records(leaves: DataFrame, replicas: list[str]) -> DataFrame:
    """Return one row per offset and replica that is missing, unreadable, outvoted or disputed."""
    replica_records = F.collect_set(
        F.struct("replica", "digest", "readable", "length", "url")
    )
    readable_records = F.filter("held", lambda record: record.readable)

    def count_votes(record: Column) -> Column:
        return F.size(
            F.filter(
                readable_records,
                lambda other: other.digest.eqNullSafe(record["digest"]),
            )
        )

    def has_majority(record: Column) -> Column:
        return 2 * count_votes(record) > F.size(readable_records)

    current_record = F.array_max(
        F.filter("held", lambda record: record.replica == F.col("replica"))
    )
    status = (
        F.when(current_record.isNull(), F.when(F.size(readable_records) > 0, "missing"))
        .when(~current_record["readable"].eqNullSafe(True), "unreadable")
        .when(has_majority(current_record), F.lit(None))
        .when(F.exists(readable_records, has_majority), "outvoted")
        .otherwise("disputed")
    )
    digests_match = (F.size("held") == len(replicas)) & (
        F.size(F.array_distinct("held.digest")) == 1
    )
    return (
        leaves.groupBy("archive", "offset")
        .agg(replica_records.alias("held"))
        .filter(~digests_match)
        .withColumn("replica", F.explode(F.lit(replicas)))
        .select(
            "archive",
            "replica",
            status.alias("status"),
            "offset",
            F.coalesce(
                current_record["length"], F.array_max(readable_records["length"])
            ).alias("length"),
            F.array_min(readable_records["url"]).alias("url"),
        )
        .filter(F.col("status").isNotNull())
    )


def _build_audit_report(roots: DataFrame, faults: DataFrame) -> DataFrame:
    root_hashes = roots.select(
        "archive", "replica", F.lower(F.hex("digest")).alias("root")
    )
    faulty = faults.join(root_hashes, ["archive", "replica"], "left")
    intact = root_hashes.join(
        faults.select("archive", "replica").distinct(), root_hashes.columns[:2], "anti"
    )
    return intact.withColumn("status", F.lit("intact")).unionByName(
        faulty, allowMissingColumns=True
    )
