"""A data request: what to inventory, extract and harmonize."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquaspark.functions.text import iso_date


@dataclass(frozen=True)
class Request:
    """Filters of one request.

    Dates are inclusive ``yyyy-MM-dd`` bounds; an empty bound is unbounded. Results whose date
    is in another form, or impossible, never match a request. All text comparisons are exact.
    """

    groups: tuple[str, ...] = ("temperature", "conductivity")
    start_date: str = "2000-01-01"
    end_date: str = "2020-12-31"
    media: tuple[str, ...] = ("Water", "water")
    site_type: str | None = "Stream"
    min_results: int = 1
    # None: no area; sites count wherever they lie, without coordinates too.
    # Several areas count together.
    aoi_id: str | tuple[str, ...] | None = "aoi_piedmont"
    buffer_m: float = 0.0
    # Optional station-side filters, the usual alternatives to an area: exact site
    # ids, a WGS84 box (xmin, ymin, xmax, ymax) on stored coordinates, watershed code prefixes and
    # state codes. None means no filter, and so does an empty list of prefixes or states.
    site_ids: tuple[str, ...] | None = None
    bbox: tuple[float, float, float, float] | None = None
    huc8_prefixes: tuple[str, ...] | None = None
    state_codes: tuple[str, ...] | None = None

    def station_predicate(self) -> Column:
        """Site type and the optional station filters, as one predicate on the station table."""
        pred = F.lit(True)
        if self.site_type is not None:
            pred = pred & (F.col("site_type") == F.lit(self.site_type))
        if self.site_ids is not None:
            pred = pred & F.col("site_id").isin(list(self.site_ids))
        if self.bbox is not None:
            xmin, ymin, xmax, ymax = self.bbox
            pred = pred & F.col("lon").between(xmin, xmax) & F.col("lat").between(ymin, ymax)
        if self.huc8_prefixes:
            hit = F.lit(False)
            for prefix in self.huc8_prefixes:
                hit = hit | F.col("huc8").startswith(prefix)
            pred = pred & hit
        if self.state_codes:
            pred = pred & F.col("state_code").isin(list(self.state_codes))
        # Used in where(): a null result drops the row like false, and the plain predicate can
        # still be pushed to the Parquet scan.
        return pred

    def date_predicate(self, column: str = "start_date") -> Column:
        c = F.col(column)
        # Plain string bounds reach the Parquet scan as pushed filters; the format and calendar
        # checks cost far more for each row, so they only refine what the bounds leave.
        pred = c.isNotNull()
        if self.start_date:
            pred = pred & (c >= F.lit(self.start_date))
        if self.end_date:
            pred = pred & (c <= F.lit(self.end_date))
        return pred & iso_date(c).isNotNull()

    def media_predicate(self, column: str = "media") -> Column:
        return F.col(column).isin(list(self.media))

    def result_predicate(self, names: list[str]) -> Column:
        """Media, date and characteristic filters on the results table."""
        return self.media_predicate() & F.col("characteristic").isin(names) & self.date_predicate()


DEFAULT_REQUEST = Request()
