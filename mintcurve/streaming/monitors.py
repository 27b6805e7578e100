"""Streaming price monitors: per-printing state, weekly summaries, and price move alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintcurve.functions.dates import is_in_dates, month_start, week_start
from mintcurve.functions.keys import KEY_DAY_COLUMNS, PRINTING_COLUMNS, printing_key
from mintcurve.functions.money import MONEY, cents_to_money
from mintcurve.operators.incremental import distinct_dates
from mintcurve.operators.weekly import pack_weeks, unpack_weeks
from mintcurve.plans.facts import with_price_metrics
from mintcurve.plans.models import filter_analysis_rows, build_wide_daily_prices
from mintcurve.plans.staging import stage_prices_in_cents
from mintcurve.quality.rules import DAILY_BOUNDS
from mintcurve.sources.storage import DatePartitionedTable, Table
from mintcurve.streaming.batches import ArrivalLog, for_each_batch

_ONE_DAY = timedelta(days=1)


class PrintingState:
    """Track each printing's first and last observed dates, latest price and peak price.

    Min and max aggregates are unaffected by ordering and duplicates, so Spark's state store holds
    just one small row per printing. Nearly every printing changes with each day of prices, so
    each micro-batch overwrites the whole table.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = f"""card_printing_key string, product_id bigint, printing_type string,
                     first_date date, last_date date, last_priced_date date,
                     latest_price {MONEY}, peak_price {MONEY}"""
        self.table = Table(spark, f"{root}/printings", schema)
        self._checkpoint = f"{root}/checkpoint"

    def run(self, prices: DataFrame) -> None:
        state_df = (
            stage_prices_in_cents(prices)
            .selectExpr("*", "nvl2(market_cents, price_date, NULL) AS priced_date")
            .groupBy(*PRINTING_COLUMNS)
            .agg(
                F.expr("min(price_date) AS first_date"),
                F.expr("max(price_date) AS last_date"),
                F.expr("max(priced_date) AS last_priced_date"),
                cents_to_money("max_by(market_cents, priced_date)").alias(
                    "latest_price"
                ),
                cents_to_money("max(market_cents)").alias("peak_price"),
            )
        )
        for_each_batch(
            state_df, self._checkpoint, self._take_in, output_mode="complete"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _take_in(self, state_df: DataFrame, _batch_id: int) -> None:
        self.table.replace(state_df.select("*", printing_key()))


class WeeklySetSummary:
    """Aggregate row counts, days observed, price coverage and price level per set and week.

    Each micro-batch recomputes the affected weeks from all rows received for them so far.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = f"""group_id bigint, week_start date, observation_count bigint,
                     days_observed bigint, priced_count bigint, mean_price double,
                     max_price {MONEY}"""
        self.table = DatePartitionedTable(spark, f"{root}/weeks", schema, "week_start")
        self._seen = ArrivalLog(spark, f"{root}/seen")
        self._checkpoint = f"{root}/checkpoint"

    def run(self, prices: DataFrame) -> None:
        for_each_batch(
            stage_prices_in_cents(prices).drop("mid_cents"),
            self._checkpoint,
            self._take_in,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.add(batch_df, batch_id)
        history_df = self._seen.prices_in_weeks_of(distinct_dates(batch_df))
        packed_df = pack_weeks(
            history_df, ["group_id", *PRINTING_COLUMNS], "price_date", ["market_cents"]
        )
        self.table.replace_dates(
            unpack_weeks(packed_df, "price_date", ["market_cents"])
            .groupBy("group_id", week_start())
            .agg(
                F.expr("count(*) AS observation_count"),
                F.expr("count(DISTINCT price_date) AS days_observed"),
                F.expr("count(market_cents) AS priced_count"),
                F.expr("avg(market_cents) / 100 AS mean_price"),
                cents_to_money("max(market_cents)").alias("max_price"),
            )
        )


class MoveAlerts:
    """Emit one alert per implausible day-over-day price move, once both days have arrived.

    A micro-batch can only complete day pairs that end on one of its dates or on the day after, so
    only the weeks around those dates are re-read.
    """

    def __init__(self, spark: SparkSession, root: str, single_cards: DataFrame):
        schema = f"""card_printing_key string, price_date date, prev_day_price {MONEY},
                     market_price {MONEY}, pct_change_1d double, month_start date"""
        self.table = DatePartitionedTable(
            spark, f"{root}/alerts", schema, "month_start"
        )
        self._single_cards = single_cards
        self._seen = ArrivalLog(spark, f"{root}/seen")
        self._checkpoint = f"{root}/checkpoint"

    def run(self, prices: DataFrame) -> None:
        for_each_batch(
            stage_prices_in_cents(prices).drop("mid_cents"),
            self._checkpoint,
            self._take_in,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("month_start")

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.add(batch_df, batch_id)
        batch_dates = distinct_dates(batch_df)
        end_dates = sorted({*batch_dates, *[day + _ONE_DAY for day in batch_dates]})
        history_df = self._seen.prices_in_weeks_of(
            [*end_dates, *[day - _ONE_DAY for day in batch_dates]]
        )
        metrics_df = with_price_metrics(
            filter_analysis_rows(
                build_wide_daily_prices(history_df, self._single_cards, by_series=True)
            )
        )
        alerts_df = metrics_df.filter(
            is_in_dates("price_date", end_dates) & DAILY_BOUNDS.exceeded_materially()
        )
        self.table.upsert(
            alerts_df.select("*", month_start()).select(*self.table.columns),
            KEY_DAY_COLUMNS,
        )
