"""Warehouse storage and registration of its tables and views in the Spark SQL catalog."""

from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from mintcurve.functions.keys import KEY_COLUMN, pack_key, unpack_key
from mintcurve.functions.money import money_to_cents
from mintcurve.operators.joins import is_broadcastable
from mintcurve.plans.models import filter_analysis_rows
from mintcurve.plans.relations import RELATIONS, Relation
from mintcurve.plans.staging import upsert_corrections
from mintcurve.sources.day_notes import DailyMetadataStore
from mintcurve.sources.files import Location
from mintcurve.sources.schemas import SCHEMAS
from mintcurve.sources.storage import (
    DatePartitionedTable,
    PrintingDayTable,
    StagedPriceTable,
    Table,
)

# Lookup table for views and loads: one row per product with its set, corrected release date and tier.
PRODUCT_CATALOG = Relation(
    "intermediate",
    ("stage_sets", "stage_products"),
    """product_id bigint, product_name string, product_name_clean string, card_number string,
    rarity string, card_type string, evolution_stage string, hp int, is_sealed_product boolean,
    product_url string, image_url string, set_id bigint, set_name string, set_abbreviation string,
    set_release_date date, is_set_cohort_eligible boolean, is_supplemental boolean,
    rarity_tier string, is_analysis_eligible boolean""",
)

_RELATIONS = {"product_catalog": PRODUCT_CATALOG, **RELATIONS}

# Tables that grow daily and are partitioned by date.
_DATE_PARTITIONED_TABLES = {
    "stage_prices": StagedPriceTable,
    "daily_price_fact": PrintingDayTable,
}

# Intermediate relations are views. The catalog stores views as SQL text, so these duplicate the
# final join of their models; business rules are already applied in the source tables.
VIEWS = {
    "card_printings": """
        SELECT md5(concat_ws('-', product_id, printing_type)) AS card_printing_key, *
        FROM (SELECT DISTINCT product_id, printing_type FROM {stage_prices})
        JOIN {product_catalog} USING (product_id)""",
    "price_snapshots": """
        SELECT md5(concat_ws('-', product_id, printing_type)) AS card_printing_key, *,
               bigint(datediff(price_date, set_release_date)) AS days_since_set_release,
               market_price IS NOT NULL AS has_market_price
        FROM (SELECT product_id, printing_type, price_date,
                     first(low_price) AS low_price, first(mid_price) AS mid_price,
                     first(high_price) AS high_price, first(market_price) AS market_price,
                     first(direct_low_price) AS direct_low_price
              FROM {stage_prices} GROUP BY ALL)
        JOIN {product_catalog} USING (product_id)""",
}

# A published view is either live or frozen. A frozen view reads a materialized snapshot.
_LIVE, _FROZEN = "live", "frozen"


class Warehouse:
    """Relations stored under ``root`` and registered in SQL as ``<name>_<layer>.<relation>``.

    Tables are external: the files are the source of truth, and :meth:`register` exposes them in any
    session. Like the lazy models, a warehouse provides the denormalized DataFrames used by analyses.

    Jobs persist state in ``<root>/state``: the active ``corrections``, the ``seen_printings`` used
    to extend the dimension, and ``staged_days``, the landing data version of each staged day.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "cards"):
        if not name.isidentifier():
            raise ValueError(f"{name!r} cannot be part of a schema name")
        self.spark = spark
        self.root = root
        self.name = name
        self.corrections = DatePartitionedTable(
            spark,
            f"{root}/state/corrections",
            f"{SCHEMAS['price_corrections']}, month_start date",
            "month_start",
        )
        self.seen_printings = Table(
            spark, f"{root}/state/printings", "product_id bigint, printing_type string"
        )
        self.staged_days = DailyMetadataStore(spark, f"{root}/state/staged_days")
        self._registered: set[str] = set()
        self._first_use = RLock()

    def __getitem__(self, relation: str) -> DataFrame:
        self._register_once(relation)
        return self.spark.table(self.sql_name(relation)).selectExpr(
            *_RELATIONS[relation].columns
        )

    def __contains__(self, relation: str) -> bool:
        """Return whether the relation has ever been published."""
        if relation in VIEWS:
            return bool(self._view_state(relation).read_note())
        return self.table(relation).exists()

    def sql_name(self, relation: str) -> str:
        return f"{self.name}_{_RELATIONS[relation].layer}.{relation}"

    def table(self, relation: str) -> Table:
        """Return a relation's storage table. Call :meth:`register` after writing to it directly."""
        definition = _RELATIONS[relation]
        table_cls = _DATE_PARTITIONED_TABLES.get(relation, Table)
        return table_cls(
            self.spark, f"{self.root}/{definition.layer}/{relation}", definition.schema
        )

    @property
    def fact(self) -> PrintingDayTable:
        """Storage for the daily price fact table, used by load and merge jobs."""
        return self.table("daily_price_fact")

    def corrected(self, raw_prices: DataFrame) -> DataFrame:
        """Apply all corrections merged into this warehouse to raw landing prices."""
        if not self.corrections.exists():
            return raw_prices
        self.corrections.require_whole()
        return upsert_corrections(raw_prices, self.corrections.read())

    def publish(self, relation: str, df: DataFrame) -> None:
        """Overwrite a stored relation and register it."""
        self.table(relation).replace(df)
        self.register(relation)

    def publish_view(self, view: str) -> None:
        """Publish a live view over the staged prices and the product catalog."""
        self._view_state(view).write_note(_LIVE)
        self.register(view)

    def freeze_view(self, view: str) -> None:
        """Pin a view to a snapshot of its current rows until it is published again."""
        if self._view_state(view).read_note() == _LIVE:
            self.table(view).replace(self[view])
            self._view_state(view).write_note(_FROZEN)
        if view in self:
            self.register(view)

    def register(self, relation: str) -> None:
        """Register a relation's current stored state in the Spark catalog."""
        name = self.sql_name(relation)
        layer_path = f"{self.root}/{_RELATIONS[relation].layer}"
        self._sql(
            f"CREATE SCHEMA IF NOT EXISTS {name.split('.')[0]} LOCATION {{path}}",
            layer_path,
        )
        if relation in VIEWS:
            self._register_view(relation)
        else:
            self._register_table(relation, name)
        self._registered.add(relation)

    def register_all(self) -> None:
        """Register all previously published relations in this session."""
        for relation in filter(self.__contains__, _RELATIONS):
            self.register(relation)

    @property
    def printing_dimension(self) -> DataFrame:
        """The stored printing dimension table."""
        return self["printing_dimension"]

    @property
    def single_cards(self) -> DataFrame:
        """The printing dimension deduplicated to one row per product."""
        return self.printing_dimension.drop(KEY_COLUMN, "printing_type").dropDuplicates(
            ["product_id"]
        )

    @property
    def observations(self) -> DataFrame:
        """The daily price fact table joined to the printing dimension."""
        return self._wide("daily_price_fact").withColumn(
            "mid_cents", money_to_cents("mid_price")
        )

    # Window functions over the stored fact table do their own partitioning by series.
    series = observations

    @property
    def analysis_rows(self) -> DataFrame:
        """The ``observations`` that are eligible, released and priced."""
        return filter_analysis_rows(self.observations)

    @property
    def movements(self) -> DataFrame:
        """The price metrics table joined to the printing dimension."""
        return self._wide("price_metrics").withColumn(
            "prev_day_cents", money_to_cents("prev_day_price")
        )

    def _wide(self, relation: str) -> DataFrame:
        dimension = self["printing_dimension"].drop("is_set_cohort_eligible")
        if is_broadcastable(dimension):
            joined_df = self[relation].join(dimension, KEY_COLUMN)
        else:
            joined_df = unpack_key(
                pack_key(self[relation]).join(pack_key(dimension), KEY_COLUMN)
            )
        return joined_df.withColumn("market_cents", money_to_cents("market_price"))

    def _view_state(self, view: str) -> Location:
        return Location(self.spark, f"{self.root}/state/{view}.view")

    def _register_once(self, relation: str) -> None:
        with self._first_use:
            if relation not in self._registered:
                self.register(relation)

    def _register_table(self, relation: str, name: str) -> None:
        table = self.table(relation)
        catalog = self.spark.catalog
        table.require_whole()
        if catalog.tableExists(name):
            # Dropping an external table removes only its catalog entry, not its data files.
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and does not belong to a warehouse")
            self.spark.sql(f"DROP TABLE {name}")
        partition_clause = (
            "PARTITIONED BY (price_date)"
            if relation in _DATE_PARTITIONED_TABLES
            else ""
        )
        self._sql(
            f"CREATE TABLE {name} ({table.schema}) USING parquet {partition_clause} LOCATION {{path}}",
            table.path,
        )
        if relation in _DATE_PARTITIONED_TABLES:
            catalog.recoverPartitions(name)

    def _register_view(self, relation: str) -> None:
        if self._view_state(relation).read_note() == _FROZEN:
            snapshot_table = f"{self.sql_name(relation)}_frozen"
            self._register_table(relation, snapshot_table)
            query = f"SELECT * FROM {snapshot_table}"
        else:
            tables = ("stage_prices", "product_catalog")
            for table in tables:
                self._register_once(table)
            query = VIEWS[relation].format(
                **{table: self.sql_name(table) for table in tables}
            )
        columns = ", ".join(_RELATIONS[relation].columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(relation)} AS SELECT {columns} FROM ({query})"
        )

    def _sql(self, statement: str, path: str) -> None:
        self.spark.sql(statement, path=Location(self.spark, path).absolute())
