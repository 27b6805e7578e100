"""A cache of per-day computed values, invalidated when a day's data version changes."""

import json
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import SparkSession

from mintcurve.sources.files import Location


class DailyMetadataStore:
    """A small JSON file holding one integer per day and the data version it was computed from."""

    def __init__(self, spark: SparkSession, path: str):
        self._file = Location(spark, path)

    def refreshed(
        self,
        versions: Mapping[date, str],
        compute_values: Callable[[list[date]], Mapping[date, int]],
    ) -> dict[date, int]:
        """Refresh the cache and return the value for each day in ``versions``.

        ``compute_values`` is called only for new or changed days. Days it omits default to 0.
        """
        values_by_day = {
            day: value
            for day, version, value in self._read()
            if versions.get(day) == version
        }
        if stale_days := sorted(versions.keys() - values_by_day.keys()):
            values_by_day |= dict.fromkeys(stale_days, 0) | dict(
                compute_values(stale_days)
            )
            entries = [
                (day.isoformat(), versions[day], values_by_day[day])
                for day in sorted(versions)
            ]
            self._file.write_note(json.dumps(entries))
        return values_by_day

    def forget(self) -> None:
        """Invalidate all cached values."""
        self._file.write_note("")

    def _read(self) -> list[tuple[date, str, int]]:
        try:
            entries = json.loads(self._file.read_note())
        except json.JSONDecodeError:
            # The file is missing or empty, or a write was interrupted.
            return []
        return [
            (date.fromisoformat(day), version, value) for day, version, value in entries
        ]
