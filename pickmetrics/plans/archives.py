"""Jobs that load archived and legacy data into the history store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pickmetrics import schemas
from pickmetrics.operators.enrich import enrich_positions
from pickmetrics.operators.kpis import hourly_kpis
from pickmetrics.operators.normalize import normalize_positions
from pickmetrics.operators.tours import prepare_lookup
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sources.history_store import HistoryStore
from pickmetrics.sources.history_text import import_history_lines, import_saved_history
from pickmetrics.workspace import materialize


def restore_history(
    saved_path: str | None, store: HistoryStore, rejects_path: str
) -> None:
    """Load a saved history into the store so the daily job can resume from it.

    A missing saved history is treated as empty, and rows without an id are quarantined at
    ``rejects_path``. Existing rows in the store are preserved, so the restore is idempotent.
    """
    store.adopt(import_saved_history(store.spark, saved_path, rejects_path))


def migrate_history(
    history_log: DataFrame,
    lines_path: str | None,
    store: HistoryStore,
    rejects_path: str,
    header: str | None = None,
) -> None:
    """Migrate a history log and the legacy text history into the store, deduplicated by id.

    The log takes precedence over the text history, and later lines over earlier ones. Existing
    rows in the store are preserved, so the migration is idempotent. Invalid lines are quarantined
    at ``rejects_path``, except those that start with ``header``.
    """
    parsed = import_history_lines(store.spark, lines_path, rejects_path, header)
    valid_rows = parsed.filter(col("verdict") == "ok").withColumnRenamed(
        "line_no", "row_no"
    )
    store.adopt(
        history_log.select(*schemas.HISTORY_LOG.names), valid_rows.drop("verdict")
    )


def rebuild_from_sheets(
    sheets: DataFrame,
    lookup: DataFrame | None,
    store: HistoryStore,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute and upsert the history for the days covered by archived position sheets.

    The sheets were filtered and deduplicated when archived and contain point-in-time master data,
    so every row with a valid date is used as is.

    Returns:
        The rebuilt rows as stored, with a ``replaced`` flag marking those that overwrote a row.
    """
    optional_cols = [
        name
        for name in schemas.POSITIONS.names
        if name not in ("pick_date", "pick_hour")
    ]
    positions = schemas.conform(
        normalize_positions(sheets), schemas.POSITIONS, "sheets", optional_cols
    )
    valid_positions = positions.dropna(subset="pick_date")
    detail = enrich_positions(valid_positions, prepare_lookup(lookup), settings)
    hourly = materialize(hourly_kpis(detail, settings=settings), "hourly")

    existing_ids = store.read().select("history_id", lit(True).alias("replaced"))
    store.upsert(hourly)
    rebuilt = store.read().join(hourly, "history_id", "left_semi")
    return rebuilt.join(existing_ids, "history_id", "left").fillna({"replaced": False})
