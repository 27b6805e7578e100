"""Lazy query plans for all warehouse relations, built on the landing tables."""

from functools import cached_property
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from mintcurve.functions.keys import KEY_COLUMN, PRINTING_COLUMNS, printing_key
from mintcurve.functions.money import cents_to_money
from mintcurve.operators.joins import project_lookup
from mintcurve.operators.layout import repartition_unskewed_keys
from mintcurve.operators.weekly import pack_weeks, repartition_by_series, unpack_weeks
from mintcurve.plans import catalog, facts, staging
from mintcurve.plans.relations import RELATIONS, select_published_columns
from mintcurve.runtime import estimate_partition_count
from mintcurve.sources.tables import LazyTables, read_tables


class Marts(Protocol):
    """Interface used by most analyses, implemented by :class:`Models` and the stored warehouse."""

    printing_dimension: DataFrame
    single_cards: DataFrame
    observations: DataFrame
    series: DataFrame
    analysis_rows: DataFrame
    movements: DataFrame


class Models:
    """Lazily evaluated warehouse models. Nothing is persisted, and nothing runs before an action.

    ``models[name]`` returns a published relation or a landing table. Analyses use the denormalized
    (*wide*) DataFrames such as ``observations`` and ``movements``, which include every dimension
    column alongside ``market_cents`` and ``mid_cents``. Catalyst prunes unused columns down to the
    Parquet scans.

    If ``blank_clears`` is true, an override without a date sets the set's release date to null.
    """

    def __init__(self, tables: LazyTables, blank_clears: bool = False):
        self.tables = tables
        self.blank_clears = blank_clears

    def with_catalog(self, catalog_df: DataFrame) -> "Models":
        """Return a copy that uses a materialized ``catalog``, for jobs that join it repeatedly."""
        models = Models(self.tables, self.blank_clears)
        models.catalog = catalog_df
        return models

    def by_printing(self) -> "Models":
        """Return models partitioned by printing, so each series is processed in one task.

        Use these only for the snapshots, fact and metrics. Each needs one shuffle and emits its
        keys in runs that compress well. The other relations need catalog columns that are pruned
        here. Calling this method triggers small Spark jobs.
        """
        valid_prices = self["card_prices"].filter(staging.HAS_PRINTING_KEYS)
        tables = self.tables.replacing(
            card_prices=repartition_unskewed_keys(
                valid_prices, ["product_id", "sub_type_name"]
            )
        )
        products = project_lookup(self.catalog, [*facts.CATALOG_COLUMNS, "rarity"])
        return Models(tables, self.blank_clears).with_catalog(products)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name) if name in RELATIONS else self.tables[name]

    @cached_property
    def stage_sets(self) -> DataFrame:
        return staging.stage_sets(self.tables["card_sets"])

    @cached_property
    def stage_products(self) -> DataFrame:
        return staging.stage_products(self["card_products"], self["product_attributes"])

    @cached_property
    def stage_prices(self) -> DataFrame:
        return staging.stage_prices(self["card_prices"])

    @cached_property
    def card_printings(self) -> DataFrame:
        return catalog.card_printings(self.stage_prices, self.catalog)

    @cached_property
    def price_snapshots(self) -> DataFrame:
        return facts.price_snapshots(self.stage_prices, self.catalog)

    @cached_property
    def printing_dimension(self) -> DataFrame:
        return catalog.printing_dimension(self.card_printings, self["rarity_tiers"])

    @cached_property
    def daily_price_fact(self) -> DataFrame:
        return facts.daily_price_fact(self.stage_prices, self.catalog)

    @cached_property
    def price_metrics(self) -> DataFrame:
        return select_published_columns("price_metrics", self.movements)

    @cached_property
    def sets(self) -> DataFrame:
        """Deduplicated sets with release date overrides applied."""
        deduplicated_sets = self.stage_sets.dropDuplicates(["set_id"])
        return catalog.apply_overrides(
            deduplicated_sets, self["release_overrides"], self.blank_clears
        )

    @cached_property
    def products(self) -> DataFrame:
        """Staged products, deduplicated first so that duplicates do not inflate joins."""
        deduplicated_products = self["card_products"].dropDuplicates(["product_id"])
        return staging.stage_products(deduplicated_products, self["product_attributes"])

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per product, joined to its set."""
        return catalog.join_sets(self.products, self.sets)

    @cached_property
    def single_cards(self) -> DataFrame:
        """The catalog with sealed products excluded and rarity tiers added."""
        return catalog.map_tiers(
            catalog.exclude_sealed(self.catalog), self["rarity_tiers"]
        )

    @cached_property
    def catalogued_prices(self) -> DataFrame:
        """The denormalized form of ``price_snapshots``."""
        return build_wide_daily_prices(self._cents, self.catalog)

    @cached_property
    def observations(self) -> DataFrame:
        """The denormalized form of ``daily_price_fact``."""
        return build_wide_daily_prices(self._cents, self.single_cards)

    @cached_property
    def analysis_rows(self) -> DataFrame:
        """``observations`` filtered to eligible, released and priced rows."""
        return filter_analysis_rows(self.observations)

    @cached_property
    def series(self) -> DataFrame:
        """``observations`` partitioned by printing, for windows and per-printing medians."""
        return build_wide_daily_prices(self._cents, self.single_cards, by_series=True)

    @cached_property
    def movements(self) -> DataFrame:
        """The denormalized form of ``price_metrics``.

        The long surrogate key is derived last to keep it out of the window sort.
        """
        return facts.with_price_metrics(filter_analysis_rows(self.series)).withColumn(
            KEY_COLUMN, printing_key()
        )

    @cached_property
    def _cents(self) -> DataFrame:
        return staging.stage_prices_in_cents(self["card_prices"])


def build_wide_daily_prices(
    prices: DataFrame, products: DataFrame, by_series: bool = False
) -> DataFrame:
    """Join prices staged in cents to ``products``, returning one wide row per printing and day.

    Deduplication, the product join and key derivation all run on rows packed by week.
    """
    price_columns = [column for column in prices.columns if column.endswith("_cents")]
    weekly_df = catalog.join_products(
        pack_weeks(prices, PRINTING_COLUMNS, "price_date", price_columns), products
    )
    if by_series:
        weekly_df = repartition_by_series(
            weekly_df, PRINTING_COLUMNS, estimate_partition_count(prices)
        )
    daily_df = unpack_weeks(
        weekly_df.withColumn(KEY_COLUMN, printing_key()), "price_date", price_columns
    )
    flagged_df = facts.with_age_and_flags(daily_df, price="market_cents")
    return flagged_df.withColumn("market_price", cents_to_money("market_cents"))


def filter_analysis_rows(observations: DataFrame) -> DataFrame:
    """Filter wide observations to eligible, released and priced rows."""
    return observations.filter(f"is_analysis_eligible AND {facts.RELEASED_AND_PRICED}")


def read_models(spark: SparkSession, data_dir: str) -> Models:
    """Return lazy models over the tables in ``data_dir``."""
    return Models(read_tables(spark, data_dir))


def open_marts(spark: SparkSession, source: str | Marts) -> Marts:
    """Read models from a data directory, or return existing marts (such as a warehouse) as is."""
    return read_models(spark, source) if isinstance(source, str | PathLike) else source
