"""License notice detection using MinHash bands over sliding word windows.

MinHash signatures are computed for every window and joined to the template signatures in the scan
stage, using Spark's code generation. Only the passages around hash collisions are shuffled, then
verified by exact shingle containment. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintcurve.llm.banding import bands_needed
from mintcurve.llm.documents import document_key, document_text, stored
from mintcurve.operators.joins import join_lookup
from mintcurve.runtime import create_local_df

# Standard wording of common license notices, as (SPDX identifier, text) pairs.
NOTICES = (
    ("AGPL-3.0", "under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    ("CC-BY-4.0", "under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-NC-ND-4.0", "under CC BY-NC-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "under CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "under CC BY-ND 4.0"),
    ("CC-BY-SA-4.0", "under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "under the GNU General Public License, version 2"),
    (
        "GPL-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
    ),
    ("GPL-3.0", "under the GNU General Public License, version 3"),
    (
        "GPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    ("LGPL-3.0", "under the GNU Lesser General Public License, version 3"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Templates and their signatures are broadcast, so cap both their count and total size.
MAX_TEMPLATES = 10_000
MAX_TEMPLATE_CHARS = 8 << 20


@dataclass(frozen=True)
class LicenseScanConfig:
    """Match threshold and search parameters for license detection.

    A text matches a template if a single passage contains at least the fraction ``containment`` of
    the template's distinct shingles of ``shingle_words`` words. Case, punctuation and whitespace
    are ignored. Windows of ``window_words`` start every ``stride`` words. The number of bands is
    chosen to keep the false negative rate within ``miss_probability``, even for the shortest template.
    """

    shingle_words: int = 3
    containment: float = 0.8
    window_words: int = 12
    stride: int = 8
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window_shingles:
            raise ValueError(
                "windows must overlap so far that every shingle lies in one"
            )

    @property
    def window_shingles(self) -> int:
        return self.window_words - self.shingle_words + 1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``has_license``, ``licenses`` and ``matches`` for each input row.

    ``templates`` are (license name, notice text) pairs, each with at least one shingle. ``matches``
    lists the ``license`` and highest ``containment`` of each matched template, and ``licenses`` the
    sorted names. A match is dropped if a better one covers all its shingles, to avoid confusing
    versions of a license; tied matches are all kept. Null and empty texts match nothing. Duplicate
    rows and null ids are preserved. Empty input gives empty output.
    """
    catalog = _build_template_catalog(docs.sparkSession, templates, config)
    verified = _verify_candidates(
        _find_candidates(docs, catalog, config), catalog, config
    )
    best_matches = stored(_select_best_matches(verified))
    matches = F.coalesce("matches", F.array())
    return join_lookup(
        docs.select(document_key()), best_matches, ["key"], "left"
    ).select(
        "key.doc_id",
        (F.size(matches) > 0).alias("has_license"),
        F.array_distinct(matches["license"]).alias("licenses"),
        matches.alias("matches"),
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column, width: int) -> Column:
    """Return the distinct shingles of ``width`` words, each as an array."""
    shingles = F.transform(words, lambda _, i: F.slice(words, i + 1, width))
    return F.array_distinct(
        F.filter(shingles, lambda shingle: F.size(shingle) == width)
    )


def _shingles_to_strings(shingles: Column) -> Column:
    return F.transform(shingles, lambda shingle: F.array_join(shingle, " "))


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[tuple[str, str]], config: LicenseScanConfig
) -> DataFrame:
    """Build one row per ``template`` with its ``license``, ``length`` in words and ``shingles``."""
    if (
        len(templates) > MAX_TEMPLATES
        or sum(len(t) for _, t in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            "too many templates to broadcast; scan for them in several calls"
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_local_df(
        spark, rows, "template int, license string, text string"
    )
    return templates_df.withColumn("words", _tokenize(F.col("text"))).select(
        "template",
        "license",
        F.size("words").alias("length"),
        _build_shingles(F.col("words"), config.shingle_words).alias("shingles"),
    )


def _find_candidates(
    docs: DataFrame, catalog: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Return, per ``key``, the ``passage`` around each window sharing a band with a ``template``."""
    shingle_counts = {
        count for (count,) in catalog.select(F.size("shingles")).collect()
    }
    if 0 in shingle_counts:
        raise ValueError(f"a template needs at least {config.shingle_words} words")
    banding_params = (
        config.window_shingles,
        config.containment,
        config.miss_probability,
    )
    num_bands = max(
        (bands_needed(count, *banding_params) for count in shingle_counts), default=1
    )
    band = F.explode(F.sequence(F.lit(1), F.lit(num_bands)))

    def hash_with_band(shingle_hash: Column) -> Column:
        return F.xxhash64("band", shingle_hash)

    template_minhash = F.array_min(
        F.transform("shingles", lambda shingle: hash_with_band(F.xxhash64(shingle)))
    )
    index = catalog.withColumn("band", band).select(
        "template", "length", template_minhash.alias("minhash")
    )

    start = F.col("start")
    shingle_hashes = {
        f"shingle_{i}": F.xxhash64(
            *(
                F.get("words", start + (i + offset))
                for offset in range(config.shingle_words)
            )
        )
        for i in range(config.window_shingles)
    }
    last_start = F.greatest(F.size("words") - config.shingle_words, F.lit(0))
    windows = (
        docs.select(document_key(), _tokenize(document_text()).alias("words"))
        .withColumn(
            "start",
            F.explode_outer(F.sequence(F.lit(0), last_start, F.lit(config.stride))),
        )
        .withColumns(shingle_hashes)
    )
    minhash = F.least(
        F.lit((1 << 63) - 1), *(hash_with_band(F.col(name)) for name in shingle_hashes)
    )
    window_signatures = windows.withColumn("band", band).withColumn("minhash", minhash)

    passage_start = F.greatest(start - F.col("length"), F.lit(0))
    passage = F.slice(
        "words",
        passage_start + 1,
        start + config.window_words + F.col("length") - passage_start,
    )
    collisions = window_signatures.join(F.broadcast(index), "minhash")
    return collisions.select("key", "template", passage.alias("passage")).distinct()


def _verify_candidates(
    candidates: DataFrame, catalog: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Return the best ``match`` per ``key`` and template that meets the containment threshold."""
    template_shingles = catalog.select(
        "template", "license", _shingles_to_strings(F.col("shingles")).alias("wanted")
    )
    passage_shingles = _shingles_to_strings(
        _build_shingles(F.col("passage"), config.shingle_words)
    )
    containment = (F.size("shared") / F.size("wanted")).alias("containment")
    match = F.struct(containment, F.size("shared").alias("size"), "shared", "license")
    return (
        candidates.join(F.broadcast(template_shingles), "template")
        .withColumn("shared", F.array_intersect("wanted", passage_shingles))
        .groupBy("key", "template")
        .agg(F.max(match).alias("match"))
        .filter(F.col("match.containment") >= config.containment)
    )


def _select_best_matches(verified: DataFrame) -> DataFrame:
    """Return, per ``key``, the ``matches`` not subsumed by a better one, at most one per template."""

    def sort_key(match: Column) -> Column:
        return F.struct(
            match["containment"].alias("containment"), match["size"].alias("size")
        )

    def is_subsumed(match: Column) -> Column:
        return F.exists(
            "all",
            lambda other: (sort_key(other) > sort_key(match))
            & (F.size(F.array_except(match["shared"], other["shared"])) == 0),
        )

    def select_output_fields(match: Column) -> Column:
        return F.struct(
            *(match[name].alias(name) for name in ("license", "containment"))
        )

    best = F.transform(
        F.filter("all", lambda match: ~is_subsumed(match)), select_output_fields
    )
    by_document = verified.groupBy("key").agg(F.collect_list("match").alias("all"))
    return by_document.select(
        "key", F.sort_array(F.array_distinct(best)).alias("matches")
    )
