"""Threshold-based statuses (green, yellow, red) for monitoring metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


@dataclass(frozen=True)
class StatusThresholds:
    """Maps a value to the colour of the highest threshold it meets, or to ``base`` if it is below all thresholds.

    Set ``digits`` to round values first when floating-point error could put them on the wrong side of a threshold.
    """

    base: str
    steps: dict[str, float]
    digits: int | None = None

    def status(self, value: Column) -> Column:
        """Return the status colour for ``value``, or null if ``value`` is null."""
        colour = when(value.isNull(), None)
        if self.digits is not None:
            value = F.round(value, self.digits)
        for name in sorted(self.steps, key=self.steps.get, reverse=True):
            colour = colour.when(value >= self.steps[name], name)
        return colour.otherwise(self.base)


# Dashboard alert thresholds.
FAILURE_THRESHOLDS = StatusThresholds("green", {"red": 1})
QUALITY_SCORE_THRESHOLDS = StatusThresholds("red", {"yellow": 95, "green": 99})
PARTITION_LAG_THRESHOLDS = StatusThresholds("green", {"yellow": 1_000, "red": 10_000})
TOPIC_LAG_THRESHOLDS = StatusThresholds("green", {"yellow": 5_000, "red": 50_000})
WRITE_P99_SECONDS_THRESHOLDS = StatusThresholds(
    "green", {"yellow": 1, "red": 5}, digits=6
)
