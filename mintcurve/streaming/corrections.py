"""Streaming job that maintains the latest version of each corrected price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintcurve.functions.dates import week_start
from mintcurve.functions.keys import KEY_DAY_COLUMNS
from mintcurve.functions.money import MONEY
from mintcurve.plans.staging import CORRECTION_VERSION, stage_prices
from mintcurve.sources.schemas import PRICE_COLUMNS
from mintcurve.sources.storage import DatePartitionedTable
from mintcurve.streaming.batches import for_each_batch

_SCHEMA = f"""
    card_printing_key string, price_date date,
    {", ".join(f"{column} {MONEY}" for column in PRICE_COLUMNS)},
    correction_id bigint, version_count bigint, landed_at timestamp_ntz, last_batch bigint,
    week_start date"""


class LatestCorrections:
    """Keeps the latest correction per printing and day, regardless of arrival order.

    Each row stores the last batch ID it counted, so a replayed batch is not double-counted.
    Corrections are rare compared with prices, so the table is partitioned by week instead of day.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = DatePartitionedTable(
            spark, f"{root}/latest", _SCHEMA, "week_start"
        )
        self._checkpoint = f"{root}/checkpoint"

    def run(self, corrections: DataFrame) -> None:
        staged = stage_prices(corrections, *CORRECTION_VERSION)
        for_each_batch(staged, self._checkpoint, self._take_in)

    def read(self) -> DataFrame:
        return self.table.read().drop("landed_at", "last_batch", "week_start")

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        def merge_corrections(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            struct_fields = ", ".join([*CORRECTION_VERSION, *PRICE_COLUMNS])
            new_version_count = (
                f"if(max(last_batch) >= {batch_id}, 0, count_if(last_batch IS NULL))"
            )
            return (
                existing.unionByName(incoming, allowMissingColumns=True)
                .groupBy(*KEY_DAY_COLUMNS, "week_start")
                .agg(
                    F.expr(f"max(struct({struct_fields})) AS latest"),
                    F.expr(
                        f"coalesce(max(version_count), 0) + {new_version_count} AS version_count"
                    ),
                )
                .selectExpr("*", "latest.*", f"{batch_id}L AS last_batch")
            )

        self.table.merge(batch.select("*", week_start()), merge_corrections)
