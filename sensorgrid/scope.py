"""Spatial and temporal scope of a job: bounding boxes, map grid, region and local date ranges."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import groupby
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import lit

from sensorgrid.functions import ColumnOrName, column
from sensorgrid.functions.geo import from_mercator, to_mercator


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box in degrees."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not (self.south < self.north and self.west < self.east):
            raise ValueError(f"{self} is empty")

    def holds(
        self,
        lat: ColumnOrName = "lat",
        lon: ColumnOrName = "lon",
        *,
        edges: bool = False,
    ) -> Column:
        """Check whether a point is inside the box. Set `edges` to include the boundary."""
        lat, lon = column(lat), column(lon)
        if edges:
            return lat.between(self.south, self.north) & lon.between(
                self.west, self.east
            )
        return (
            (lat > self.south)
            & (lat < self.north)
            & (lon > self.west)
            & (lon < self.east)
        )


@dataclass(frozen=True)
class Grid:
    """A grid of square cells anchored at a box's south-west corner; `x` runs east and `y` north.

    `cell_m` is in Web Mercator meters, so ground distance scales with the cosine of the latitude:
    500 is about 396 m at 38 degrees. The last column and row extend past the box.
    """

    box: Box
    cell_m: float

    def __post_init__(self) -> None:
        if self.cell_m <= 0:
            raise ValueError(f"the cell size must be positive, not {self.cell_m}")

    @property
    def origin(self) -> tuple[float, float]:
        """Easting and northing of the south-west corner."""
        return to_mercator(self.box.south, self.box.west, math)

    @property
    def shape(self) -> tuple[int, int]:
        """Grid dimensions as (columns, rows)."""
        west, south = self.origin
        east, north = to_mercator(self.box.north, self.box.east, math)
        return math.ceil((east - west) / self.cell_m), math.ceil(
            (north - south) / self.cell_m
        )

    def has_cell(self, x: ColumnOrName = "x", y: ColumnOrName = "y") -> Column:
        """Check whether the cell indices are within the grid bounds."""
        n_cols, n_rows = self.shape
        return column(x).between(0, n_cols - 1) & column(y).between(0, n_rows - 1)

    def cells_within(self, radius_deg: float) -> int:
        """Return an upper bound on the number of cell centers within `radius_deg` of any center."""
        west, south = self.origin
        lon_step = from_mercator(self.cell_m, 0.0, math)[1]
        lat_step = min(
            from_mercator(west, south + (row + 1) * self.cell_m, math)[0]
            - from_mercator(west, south + row * self.cell_m, math)[0]
            for row in (0, self.shape[1] - 1)
        )
        return (2 * int(radius_deg / lon_step) + 1) * (
            2 * int(radius_deg / lat_step) + 1
        )


@dataclass(frozen=True)
class Region:
    """The study area, its time zone, and the wider bounding box used to select wind stations."""

    box: Box
    weather_box: Box
    zone: str
    cell_m: float = 500.0

    @property
    def grid(self) -> Grid:
        """The map grid covering the region's bounding box."""
        return Grid(self.box, self.cell_m)


@dataclass(frozen=True)
class Dates:
    """An inclusive range of local dates. A bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the first date {self.first} is after the last date {self.last}"
            )

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    @classmethod
    def runs_of(cls, days: Iterable[date]) -> list["Dates"]:
        """Group dates into ranges of consecutive days."""
        runs = groupby(
            enumerate(sorted(days)), lambda pair: pair[1].toordinal() - pair[0]
        )
        return [
            cls(run[0][1], run[-1][1]) for run in (list(pairs) for _, pairs in runs)
        ]

    def reaching_back(self, n_days: int) -> Iterator["Dates"]:
        """Yield lookback windows of a bounded range, doubling from `n_days` to the full range."""
        while n_days <= (self.last - self.first).days:
            yield Dates(self.last - timedelta(days=n_days - 1), self.last)
            n_days *= 2
        yield self

    def hold(self, day: ColumnOrName = "local_date") -> Column:
        """Check whether a date is in the range."""
        condition = lit(True)
        if self.first:
            condition &= column(day) >= self.first
        if self.last:
            condition &= column(day) <= self.last
        return condition

    def touch_month(self, month: ColumnOrName = "local_month") -> Column:
        """Check whether a yyyyMM month overlaps the range."""
        condition = lit(True)
        if self.first:
            condition &= column(month) >= f"{self.first:%Y%m}"
        if self.last:
            condition &= column(month) <= f"{self.last:%Y%m}"
        return condition

    def instants(self, zone: str) -> tuple[datetime | None, datetime | None]:
        """Return the range's inclusive start and exclusive end as UTC timestamps."""

        def get_day_start_utc(day: date) -> datetime:
            return datetime.combine(day, time(), ZoneInfo(zone)).astimezone(UTC)

        start = get_day_start_utc(self.first) if self.first else None
        end = get_day_start_utc(self.last + timedelta(days=1)) if self.last else None
        return start, end

    def hold_instant(self, ts: ColumnOrName, zone: str) -> Column:
        """Check whether a timestamp is in the range. Supports Parquet predicate pushdown."""
        start, end = self.instants(zone)
        condition = lit(True)
        if start:
            condition &= column(ts) >= start
        if end:
            condition &= column(ts) < end
        return condition

    def whole_months(self) -> "Dates":
        """Return the range expanded to whole calendar months."""
        first = last = None
        if self.first:
            first = self.first.replace(day=1)
        if self.last:
            next_month = (self.last.replace(day=28) + timedelta(days=4)).replace(day=1)
            last = next_month - timedelta(days=1)
        return Dates(first, last)


ALL_DATES = Dates()

# The default study area and its densely covered core.
STUDY_REGION = Region(
    box=Box(south=37.2781261, north=38.063446, west=-122.683496, east=-121.814281),
    weather_box=Box(south=35.0, north=40.0, west=-125.0, east=-120.0),
    zone="America/Los_Angeles",
)
CORE_BOX = Box(south=37.701933, north=38.008050, west=-122.536985, east=-122.186437)
