"""Study region configuration."""

import calendar
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

MAX_REGIONS = 1000


@dataclass(frozen=True)
class Region:
    """An area to be mapped, with its season and its source of extra labels.

    The area is the country `adm0_name`, restricted to the province `adm1_name` unless that is None. Where regions
    overlap, a point is assigned to the one with the lowest `priority` value. `end_date` is exclusive.
    """

    name: str
    priority: int
    adm0_name: str
    adm1_name: str | None
    start_date: date
    end_date: date
    cover_source: str
    crop_class: int

    def whole_country(self) -> Self:
        """Return a copy of the region without the province filter."""
        return replace(self, adm1_name=None)

    def during(self, start_date: date, end_date: date) -> Self:
        """Return a copy of the region with the given season dates."""
        return replace(self, start_date=start_date, end_date=end_date)

    def years_later(self, years: int) -> Self:
        """Return a copy of the region with its season shifted by `years` calendar years."""
        return self.during(
            _add_years(self.start_date, years), _add_years(self.end_date, years)
        )


def _add_years(base_date: date, years: int) -> date:
    year = base_date.year + years
    return date(
        year,
        base_date.month,
        min(base_date.day, calendar.monthrange(year, base_date.month)[1]),
    )
