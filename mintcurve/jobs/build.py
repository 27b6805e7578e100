"""Warehouse builds from the landed tables, with report-only or blocking data quality checks."""

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row

from mintcurve.jobs.checking import Checker
from mintcurve.jobs.warehouse import VIEWS, Warehouse
from mintcurve.operators.joins import project_lookup
from mintcurve.plans.catalog import distinct_printings, map_tiers
from mintcurve.plans.facts import CATALOG_COLUMNS, build_fact_rows
from mintcurve.plans.models import Models
from mintcurve.plans.relations import RELATIONS
from mintcurve.quality.report import Check
from mintcurve.quality.suites import ALL_CHECKS
from mintcurve.runtime import limit_listing_parallelism, run_concurrently
from mintcurve.sources.tables import LazyTables

log = logging.getLogger(__name__)

SOURCES = ("card_sets", "card_products", "product_attributes", "card_prices")
STAGING = ("stage_sets", "stage_products", "stage_prices")
MARTS = ("printing_dimension", "daily_price_fact", "price_metrics")


@dataclass(frozen=True)
class RelationResult:
    """Result for one relation in a gated build: passed, warned, failed or skipped."""

    relation: str
    status: str
    row_count: int | None = None
    failed_checks: int | None = None


@dataclass(frozen=True)
class BuildReport:
    """The result of every check, and a row of control totals for every relation."""

    checks: list[Row]
    totals: DataFrame


class FullBuild:
    """Rebuilds and publishes relations from the landed tables, preserving merged corrections."""

    def __init__(self, tables: LazyTables, warehouse: Warehouse):
        self.tables = tables
        self.warehouse = warehouse
        self.models = Models(tables)
        self._marts: Models | None = None

    def publish(self, relations: Collection[str]) -> None:
        """Rebuild the given relations concurrently. None waits for another or reads stale data."""
        spark = self.warehouse.spark

        def publish_catalog_and_marts() -> None:
            if set(relations).difference(STAGING):
                self._publish_catalog()
                run_concurrently(
                    spark, *[partial(self.store, n) for n in MARTS if n in relations]
                )

        staging_tasks = [
            partial(self.store, name) for name in STAGING if name in relations
        ]
        run_concurrently(spark, publish_catalog_and_marts, *staging_tasks)
        for view in VIEWS.keys() & relations:
            self.warehouse.publish_view(view)

    def store(self, relation: str) -> None:
        """Materialize one relation in the warehouse."""
        models = self.models if relation in STAGING else self._marts
        if relation == "stage_prices":
            self.warehouse.staged_days.forget()
        is_fact = relation == "daily_price_fact"
        if is_fact:
            # The fact table deduplicates on write when rows include product id and printing type.
            df = build_fact_rows(
                models.stage_prices, project_lookup(models.catalog, CATALOG_COLUMNS)
            )
        elif relation == "price_metrics":
            df = models.by_printing().price_metrics
        else:
            df = models[relation]
        self.warehouse.publish(relation, df)
        if relation == "printing_dimension" and self.warehouse.seen_printings.exists():
            self.warehouse.seen_printings.replace(
                distinct_printings(models.stage_prices)
            )
        if is_fact and self.warehouse.corrections.exists():
            self.warehouse.fact.hold_mark(None)
            self.warehouse.fact.advance_mark(self.tables["card_prices"])

    def checker(self, relations: LazyTables) -> Checker:
        """Return the data quality checker for this build type."""
        return Checker(self.warehouse.spark, relations)

    def _publish_catalog(self) -> None:
        if self._marts is None:
            catalog = map_tiers(self.models.catalog, self.tables["rarity_tiers"])
            self.warehouse.publish("product_catalog", catalog)
            prices = self.warehouse.corrected(self.tables["card_prices"])
            corrected_models = Models(self.tables.replacing(card_prices=prices))
            self._marts = corrected_models.with_catalog(
                self.warehouse["product_catalog"]
            )


class QualityGate:
    """Runs a build step by step, skipping relations downstream of a failed error-severity check.

    Failed models are still published for debugging. Skipped models, including views, retain their
    previous data. Warnings never block the build.
    """

    def __init__(self, build: FullBuild, checks: Sequence[Check] = ALL_CHECKS):
        self.results: list[Row] = []
        self._build = build
        self._checks = checks
        self._verdicts: dict[str, RelationResult] = {}
        self._published: set[str] = set()

    def run(self) -> list[RelationResult]:
        """Run the build and return a result for each source and model.

        Individual check results are collected in ``results``.
        """
        # The views read the staged prices and the catalog, so decide whether to skip them before
        # overwriting either. Until then, relations are validated before they are written.
        self._judge(SOURCES)
        self._judge(staging := self._due(STAGING))
        self._judge(printings := self._due(["card_printings"]))
        snapshots_and_dimension = self._due(["price_snapshots", "printing_dimension"])
        if "stage_prices" in staging:
            for view in VIEWS.keys() - {*printings, *snapshots_and_dimension}:
                self._build.warehouse.freeze_view(view)
        self._publish([*staging, *printings, *snapshots_and_dimension])
        self._judge(snapshots_and_dimension)

        for mart in ("daily_price_fact", "price_metrics"):
            self._publish(buildable := self._due([mart]))
            self._judge(buildable)
        if failed := failed_relations(self._verdicts.values()):
            log.error("the build failed at %s", ", ".join(failed))
        return [self._verdicts[name] for name in (*SOURCES, *RELATIONS)]

    def _due(self, names: Sequence[str]) -> list[str]:
        """Mark relations with a failed or skipped dependency as skipped, and return the rest."""
        for name in names:
            upstream_statuses = {
                self._verdicts[dep].status for dep in RELATIONS[name].reads
            }
            if upstream_statuses & {"failed", "skipped"}:
                self._verdicts[name] = RelationResult(name, "skipped")
        return [name for name in names if name not in self._verdicts]

    def _publish(self, names: Sequence[str]) -> None:
        self._build.publish(names)
        self._published.update(names)

    def _judge(self, names: Sequence[str]) -> None:
        build = self._build
        relations = LazyTables(
            lambda n: (build.warehouse if n in self._published else build.models)[n]
        )
        checks = [check for check in self._checks if check.relation in names]
        count_tasks = [relations[name].count for name in names]
        with limit_listing_parallelism(build.warehouse.spark):
            run_checks = partial(build.checker(relations).run, checks)
            results, *row_counts = run_concurrently(
                build.warehouse.spark, run_checks, *count_tasks
            )
        self.results += results
        for name, row_count in zip(names, row_counts):
            failed = [r.severity for r in results if r.relation == name and r.failures]
            status = "failed" if "error" in failed else "warned" if failed else "passed"
            self._verdicts[name] = RelationResult(name, status, row_count, len(failed))


def publish_relations(
    relations: Collection[str], tables: LazyTables, warehouse: Warehouse
) -> None:
    """Fully rebuild the given relations without running checks."""
    FullBuild(tables, warehouse).publish(relations)


def build_warehouse(tables: LazyTables, warehouse: Warehouse) -> BuildReport:
    """Rebuild all relations, then run all checks. Failed checks do not block the build."""
    publish_relations(RELATIONS, tables, warehouse)
    checker = Checker(warehouse.spark, get_tables_to_check(tables, warehouse))
    results = checker.run(ALL_CHECKS)
    return BuildReport(
        results, reduce(DataFrame.union, map(checker.control_totals, RELATIONS))
    )


def build_gated(
    tables: LazyTables, warehouse: Warehouse, checks: Sequence[Check] = ALL_CHECKS
) -> list[RelationResult]:
    """Rebuild all relations not blocked by the :class:`QualityGate`."""
    return QualityGate(FullBuild(tables, warehouse), checks).run()


def get_tables_to_check(tables: LazyTables, warehouse: Warehouse) -> LazyTables:
    """Return the warehouse relations and source tables that checks read, keyed by name."""
    return LazyTables(
        lambda name: warehouse[name] if name in RELATIONS else tables[name]
    )


def failed_relations(results: Iterable[RelationResult]) -> list[str]:
    """Return the names of failed relations. Warnings alone never fail a gated build."""
    return [result.relation for result in results if result.status == "failed"]
