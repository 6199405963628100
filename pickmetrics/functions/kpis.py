"""KPI definitions.

Every KPI is the ratio of two additive aggregates (*tallies*), which are plain counts and sums.
Unlike the KPIs themselves, these can be partially aggregated and then merged, so batch jobs,
subtotals, period-to-date totals and streams all share the definitions below.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from pickmetrics.functions.arithmetic import guarded_ratio
from pickmetrics.functions.reuse import built_once
from pickmetrics.settings import DEFAULTS, Settings


class KpiRatio(NamedTuple):
    """A KPI's numerator and denominator columns, and the ID column it distinct-counts, if any."""

    numerator: str
    denominator: str
    per: str | None = None


_VOLUME_PER_CONTAINER = KpiRatio(
    "container_id_volume", "container_id_filled", "container_id"
)

KPI_RATIOS = {
    "volume_per_position": KpiRatio("volume", "with_volume"),
    "picks_per_position": KpiRatio("picks", "with_picks"),
    "positions_per_container": KpiRatio(
        "container_id_rows", "container_id_count", "container_id"
    ),
    "positions_per_list": KpiRatio(
        "pick_list_id_rows", "pick_list_id_count", "pick_list_id"
    ),
    "positions_per_stop": KpiRatio("stop_id_rows", "stop_id_count", "stop_id"),
    "volume_per_container": _VOLUME_PER_CONTAINER,
    "utilization": _VOLUME_PER_CONTAINER,
    "unpacked_share": KpiRatio("unpacked", "with_unpacked"),
    "key_account_share": KpiRatio("key_account", "with_category"),
    "shuttle_share": KpiRatio("shuttle", "with_category"),
    "late_share": KpiRatio("late", "with_category"),
}


@built_once
def position_tallies(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return aggregates over detail rows, excluding nulls from numerators and denominators."""
    category = col("tour_category")
    return {
        "positions": count("*"),
        "volume": F.sum("line_volume"),
        "with_volume": count("line_volume"),
        "picks": F.sum("picks"),
        "with_picks": count("picks"),
        "unpacked": count_if("unpacked"),
        "with_unpacked": count("unpacked"),
        "key_account": count_if(category == settings.key_account_category),
        "shuttle": count_if(category == settings.shuttle_category),
        "late": count_if(category == settings.late_category),
        "with_category": count(category),
    }


@built_once
def id_tallies(id_column: str) -> dict[str, Column]:
    """Return aggregates over positions that are pre-aggregated by container, pick list or stop.

    Null IDs are ignored, while '' counts as one ID. ``*_filled`` counts IDs with a non-null volume.
    """
    has_id = col(id_column).isNotNull()
    volume = when(has_id, col("volume"))
    return {
        f"{id_column}_count": count(id_column),
        f"{id_column}_rows": F.sum(when(has_id, col("positions"))),
        f"{id_column}_filled": count(volume),
        f"{id_column}_volume": F.sum(volume),
    }


def get_distinct_id_columns(kpi_names: Iterable[str]) -> list[str]:
    """Return the ID columns that the given KPIs need distinct counts of."""
    return sorted(
        {KPI_RATIOS[name].per for name in kpi_names if name != "positions"} - {None}
    )


@built_once
def kpi(name: str, settings: Settings = DEFAULTS) -> Column:
    """Compute an unrounded KPI from a row's aggregates, or null if there is nothing to average."""
    if name == "positions":
        return coalesce(col(name), lit(0))
    ratio = KPI_RATIOS[name]
    value = guarded_ratio(col(ratio.numerator), col(ratio.denominator))
    return value / settings.container_litres if name == "utilization" else value
