"""Streaming upserts into the history store from picks or pre-aggregated hourly rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from pickmetrics import schemas
from pickmetrics.functions.arithmetic import alias_columns, sum_columns
from pickmetrics.functions.kpis import position_tallies
from pickmetrics.operators.kpis import HOUR_KEYS, hourly_from_aggregates
from pickmetrics.operators.tallies import KPI_INPUTS
from pickmetrics.schemas import DATE, INT, TEXT
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.appended import AppendOnlyTable
from pickmetrics.sources.history_store import HistoryStore
from pickmetrics.sources.versioned import FolderRetention, TableLayout, VersionedTable
from pickmetrics.streaming.detail import on_new_positions
from pickmetrics.streaming.feed import Feed, read_earlier_batches, is_batch_applied
from pickmetrics.workspace import temporary_table

# One row per ID seen in an hour. `kind` names the distinct-count column it contributes to.
_OCCURRENCE_SCHEMA = schemas.build_schema(
    pick_date=DATE, segment=TEXT, pick_hour=INT, kind=TEXT, id=TEXT
)
_DISTINCT_COUNT_COLUMNS = ("container_id_filled", "pick_list_id_count", "stop_id_count")


def start_history_upsert(feed: Feed, store: HistoryStore) -> StreamingQuery:
    """Start merging history updates into the store.

    The store records each row's batch, so late and duplicate rows are handled safely and the query
    is stateless.
    """
    daily_store = store.by_day(FolderRetention(feed.versions))
    updates = feed.read(store.spark, schemas.HISTORY_UPDATES)
    return feed.apply_changes(
        updates, "updates", lambda batch_df, _: daily_store.merge_updates(batch_df)
    )


def start_hourly_history(
    feed: Feed,
    articles: DataFrame,
    lookup: DataFrame | None,
    store: HistoryStore,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start a query that aggregates picks by hour and upserts the results into the store.

    The checkpoint directory holds two state tables: the container, pick list and stop IDs seen in
    each hour, tagged with the batch that introduced them, and the hourly aggregates. Each batch
    updates both, then rewrites the affected days from the aggregates. Earlier picks are never
    re-read, so the feed must contain all picks for the days it covers.
    """
    spark = store.spark
    aggregate_retention = FolderRetention(feed.versions)
    daily_store = store.by_day(FolderRetention(feed.versions))
    seen_ids_table = AppendOnlyTable(
        spark, f"{feed.checkpoint}/seen", _OCCURRENCE_SCHEMA
    )

    def process_batch(detail: DataFrame, batch_id: int) -> None:
        with temporary_table(
            detail.select(*HOUR_KEYS, *KPI_INPUTS), "detail"
        ) as kpi_inputs:
            seen_ids = read_earlier_batches(seen_ids_table, kpi_inputs, batch_id)
            with temporary_table(
                _extract_hourly_ids(kpi_inputs).subtract(seen_ids), "sightings"
            ) as new_ids:
                deltas = _compute_aggregate_deltas(kpi_inputs, new_ids, settings)
                layout = TableLayout(
                    schemas.to_nullable_schema(deltas.schema), period="day"
                )
                aggregates = VersionedTable(
                    spark, f"{feed.checkpoint}/tallies", layout, aggregate_retention
                )
                days = aggregates.partitions_of(kpi_inputs)
                if not is_batch_applied(aggregates, batch_id):
                    seen_ids_table.add(str(batch_id), new_ids)
                    aggregates.replace(
                        days,
                        _merge_aggregates(aggregates.read(days), deltas),
                        batch_id=batch_id,
                    )
        with temporary_table(
            hourly_from_aggregates(aggregates.read(days), settings), "hourly"
        ) as hourly:
            daily_store.upsert(hourly)

    return on_new_positions(feed, "hourly", process_batch, articles, lookup, settings)


def _extract_hourly_ids(detail: DataFrame) -> DataFrame:
    """Return the IDs of each hour's filled containers, pick lists and stops.

    Duplicates are reduced map-side, before the shuffle.
    """
    filled_container_id = when(col("line_volume").isNotNull(), col("container_id"))
    id_cols = dict(
        zip(
            _DISTINCT_COUNT_COLUMNS,
            (filled_container_id, col("pick_list_id"), col("stop_id")),
        )
    )
    return (
        detail.unpivot(list(HOUR_KEYS), alias_columns(id_cols), "kind", "id")
        .dropna(subset="id")
        .distinct()
    )


def _compute_aggregate_deltas(
    detail: DataFrame, new_ids: DataFrame, settings: Settings
) -> DataFrame:
    """Compute a batch's additive deltas for each hour. Relies on positions having no null IDs."""
    position_aggs = position_tallies(settings)
    id_aggs = {
        "container_id_volume": position_aggs["volume"],
        "pick_list_id_rows": position_aggs["positions"],
        "stop_id_rows": position_aggs["positions"],
    }
    distinct_counts = {
        kind: count_if(col("kind") == kind) for kind in _DISTINCT_COUNT_COLUMNS
    }
    position_deltas = detail.groupBy(*HOUR_KEYS).agg(
        *alias_columns(position_aggs | id_aggs)
    )
    distinct_count_deltas = new_ids.groupBy(*HOUR_KEYS).agg(
        *alias_columns(distinct_counts)
    )
    return position_deltas.unionByName(distinct_count_deltas, allowMissingColumns=True)


def _merge_aggregates(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    measure_cols = [name for name in deltas.columns if name not in HOUR_KEYS]
    return (
        existing.unionByName(deltas).groupBy(*HOUR_KEYS).agg(*sum_columns(measure_cols))
    )
