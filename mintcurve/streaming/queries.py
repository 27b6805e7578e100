"""Queries that run each streaming job over a data directory and return its output table.

Every call starts from an empty checkpoint in a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from mintcurve.functions.keys import KEY_DAY_COLUMNS, pack_key, unpack_key
from mintcurve.jobs.queries import DryRun
from mintcurve.operators.joins import join_days
from mintcurve.plans.models import read_models
from mintcurve.runtime import new_scratch_path
from mintcurve.sources.landing import FEED_PRICE_COLUMNS
from mintcurve.streaming.corrections import LatestCorrections
from mintcurve.streaming.feed_landing import FeedLanding
from mintcurve.streaming.monitors import MoveAlerts, PrintingState, WeeklySetSummary
