"""Recompute previously reported days that have late-arriving picks."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from pickmetrics import schemas
from pickmetrics.operators.enrich import enrich_pick_lines
from pickmetrics.operators.extract import accepted_picks, get_booked_pick_lines
from pickmetrics.operators.kpis import HOUR_KEYS, hourly_kpis
from pickmetrics.operators.tallies import KPI_INPUTS
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.history_store import HistoryStore
from pickmetrics.sources.tables import Sources
from pickmetrics.workspace import materialize, temporary_table

log = logging.getLogger(__name__)


def get_booking_watermark(store: HistoryStore) -> datetime | None:
    """Return the time before which all bookings are in the history, if a rerun has recorded one."""
    watermark = store.table().progress.get("seen_before")
    return None if watermark is None else datetime.fromisoformat(watermark)


def rerun_late_days(
    sources: Sources,
    store: HistoryStore,
    now: datetime,
    watermark: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute and upsert the history of each day with an accepted pick booked since the last run.

    The new watermark is committed atomically with the rows, so an interrupted run cannot skip a day.

    Args:
        now: Current time at the source. The new watermark is capped at this value, so a pick with
            a future booking time cannot cause picks that arrive before then to be skipped.
        watermark: Exclusive upper bound on the booking times processed by the last run. Defaults to
            the stored watermark; if there is none, every day with a booking time is recomputed.

    Returns:
        The upserted rows as stored, with a ``positions_added`` count for each hour.
    """
    watermark = watermark or get_booking_watermark(store) or datetime.min
    is_late = col("booked_at") >= lit(watermark.isoformat()).cast("timestamp_ntz")

    late_picks = accepted_picks(sources.picks.filter(is_late), settings)
    last_booking_by_day = dict(
        late_picks.groupBy("date_packed").agg(F.max("booked_at")).collect()
    )
    log.info("%d days have picks booked since %s", len(last_booking_by_day), watermark)
    new_watermark = min(watermark, now)
    if last_booking_by_day:
        tick = datetime.resolution
        new_watermark = min(max(last_booking_by_day.values()), now - tick) + tick

    picks = sources.picks.filter(col("date_packed").isin(list(last_booking_by_day)))
    lines = get_booked_pick_lines(picks, settings)
    enriched = enrich_pick_lines(
        lines, sources.articles, sources.checked().lookup, settings
    )
    kpi_inputs = enriched.select(*HOUR_KEYS, *KPI_INPUTS, is_late.alias("is_late"))
    with temporary_table(kpi_inputs, "detail") as detail:
        late_counts = detail.filter("is_late").groupBy(*HOUR_KEYS).count()
        hourly = hourly_kpis(detail, settings=settings).join(
            late_counts.withColumnRenamed("pick_hour", "hour_from"),
            [*schemas.DAY_KEYS, "hour_from"],
            "left",
        )
        hourly = materialize(hourly, "hourly")

    store.upsert(hourly, seen_before=new_watermark.isoformat())
    counts = hourly.select(
        "history_id", coalesce("count", lit(0)).alias("positions_added")
    )
    return store.read().join(counts, "history_id")
