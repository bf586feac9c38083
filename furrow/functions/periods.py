"""Expressions for seasons, months and compositing intervals, all independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from furrow.settings import GAP_DAYS, INTERVAL_DAYS

_DAY_OF_SEASON_SQL = "datediff(CAST(acq_ts AS DATE), start_date)"


def in_season(time_col: str) -> Column:
    """Return whether a date or timestamp is between `start_date` (inclusive) and `end_date` (exclusive)."""
    return expr(f"{time_col} >= start_date AND {time_col} < end_date")


def month_start(time_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its calendar month."""
    return expr(f"trunc(CAST({time_col} AS DATE), 'month')")


@dataclass(frozen=True)
class Intervals:
    """Splits a season into intervals of `days` days, each followed by a gap of `gap_days` days.

    The expressions read the season from `start_date` and `end_date`, and the scene acquisition time from `acq_ts`.
    """

    days: int = INTERVAL_DAYS
    gap_days: int = GAP_DAYS

    def __post_init__(self) -> None:
        if self.days < 1 or self.gap_days < 0:
            raise ValueError(
                f"an interval needs at least one day and no negative gap, got {self}"
            )

    @property
    def step(self) -> int:
        """The number of days between consecutive interval starts."""
        return self.days + self.gap_days

    def covers_scene(self) -> Column:
        """Return whether the scene falls within an interval rather than a gap."""
        return expr(f"pmod({_DAY_OF_SEASON_SQL}, {self.step}) < {self.days}")

    def start_for_scene(self) -> Column:
        """Return the start date of the scene's interval, or of the preceding interval if the scene is in a gap."""
        return expr(
            f"date_sub(CAST(acq_ts AS DATE), pmod({_DAY_OF_SEASON_SQL}, {self.step}))"
        )

    def starts(self) -> Column:
        """Return an array of all interval start dates in the season."""
        last_index_sql = f"int((datediff(end_date, start_date) - 1) div {self.step})"
        return expr(
            f"transform(sequence(0, {last_index_sql}), k -> date_add(start_date, k * {self.step}))"
        )

    def end(self) -> Column:
        """Return the exclusive end date of the interval starting on `interval_start`, capped at the season end."""
        return expr(f"least(date_add(interval_start, {self.days}), end_date)")
