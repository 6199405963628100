"""Extraction of positions from raw picks.

A *pick* is a source row. A *pick line* is an accepted pick with its seconds and booking time
dropped. A *position* is a deduplicated pick line joined with its article's master data.
"""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, when

from pickmetrics import schemas
from pickmetrics.functions import stamps
from pickmetrics.functions.parsing import finite
from pickmetrics.functions.reuse import built_once
from pickmetrics.operators.normalize import fill_text
from pickmetrics.operators.skew import SLICE_COLUMN, salt_join_inputs
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sizing import is_large

_LINE_KEYS = [
    "time_packed",
    *(
        name
        for name in schemas.PICK_LINES.names
        if name not in ("pick_hour", "pick_minute")
    ),
]


def extract_positions(
    picks_df: DataFrame, articles_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return typed, deduplicated positions, with '' for missing text.

    Nulls are filled last, so two picks that differ only by null versus '' remain two positions.
    """
    return fill_text(distinct_positions(picks_df, articles_df, settings))


def distinct_positions(
    picks_df: DataFrame, articles_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deduplicated positions, leaving missing text as null.

    Each side is deduplicated before the join, which gives the same rows as doing so afterwards and
    keeps article names out of the large shuffle. Large pick inputs are first repartitioned by
    salted article key, so no task holds its entire input and one shuffle serves both steps.
    """
    if not is_large(picks_df):
        return join_article_master(
            get_distinct_pick_lines(picks_df, settings), articles_df, settings
        )
    keys_df = _select_line_keys(picks_df, settings)
    master_df = prepare_article_master(articles_df, settings)
    keys_df, master_df = salt_join_inputs(keys_df, master_df, "article_id")
    return _join_master(
        project_pick_lines(keys_df.distinct(), SLICE_COLUMN), master_df, SLICE_COLUMN
    )


def get_distinct_pick_lines(
    picks_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the deduplicated pick lines of all accepted picks. Supports streaming input."""
    return project_pick_lines(_select_line_keys(picks_df, settings).distinct())


def get_booked_pick_lines(
    picks_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deduplicated pick lines, each with the earliest ``booked_at`` among its duplicates.

    A pick without a booking time is treated as having always existed, so its line's time is null.
    """
    first_booked_at = when(every(col("booked_at").isNotNull()), F.min("booked_at"))
    by_line = _select_line_keys(picks_df, settings, "booked_at").groupBy(*_LINE_KEYS)
    return project_pick_lines(
        by_line.agg(first_booked_at.alias("booked_at")), "booked_at"
    )


def date_packed() -> Column:
    """Return a pick's packed date as an int, regardless of its stored type."""
    return col("date_packed").try_cast("int")


@built_once
def acceptance_rules(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the ordered predicates a pick must pass to be reported, keyed by exclusion reason."""
    site = col("site")
    return {
        "company": col("company") == settings.company,
        "group": col("group_code") == settings.group_code,
        "site": site.isNotNull() if settings.all_sites else site == settings.site,
        "area": ~col("area").startswith(settings.excluded_area_prefix),
        "status": col("status") == settings.status,
        "no_date": date_packed() > 0,
        "bad_date": _pick_date().isNotNull(),
    }


def accepted_picks(picks_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep picks that pass every acceptance rule, including duplicates, and add ``pick_date``."""
    schemas.require_columns(picks_df, schemas.PICKS.names, "picks")
    accepted_df = picks_df.filter(reduce(and_, acceptance_rules(settings).values()))
    return accepted_df.withColumn("pick_date", _pick_date())


def get_timestamped_picks(
    picks_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return accepted picks that have a valid time of day, with a ``picked_at`` timestamp."""
    picked_at = stamps.wall_clock(col("pick_date"), col("time_packed"))
    timestamped_df = accepted_picks(picks_df, settings).withColumn(
        "picked_at", picked_at
    )
    return timestamped_df.filter(col("picked_at").isNotNull())


def filter_picks_by_date(
    picks_df: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Filter picks to an inclusive date range; an omitted bound leaves that end unbounded.

    The packed column is compared in its stored type to allow predicate pushdown to the files or the
    database. Tables partitioned by ``pick_date`` also benefit from partition pruning.
    """
    schemas.require_columns(picks_df, ["date_packed"], "picks")
    stored_type = schemas.get_column_type(picks_df, "date_packed")
    date_range = (
        first_day or stamps.FIRST_PACKED_DAY,
        last_day or stamps.LAST_PACKED_DAY,
    )
    lower, upper = (lit(stamps.pack_date(day)).cast(stored_type) for day in date_range)
    if "pick_date" in picks_df.columns:
        picks_df = picks_df.filter(col("pick_date").between(*date_range))
    return picks_df.filter(col("date_packed").between(lower, upper))


def project_pick_lines(accepted_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project accepted picks to the pick line schema, followed by the raw ``extra_columns``."""
    return accepted_df.withColumns(_line_columns()).select(
        *schemas.PICK_LINES.names, *extra_columns
    )


def prepare_article_master(
    articles_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return distinct master rows of the reported company and group, nulling non-finite numbers."""
    schemas.require_columns(articles_df, schemas.ARTICLES.names, "articles")
    in_scope = (col("company") == settings.company) & (
        col("group_code") == settings.group_code
    )
    numeric_columns = {
        name: finite(col(name)) for name in ("piece_volume", "pack_volume", "pack_size")
    }
    cleaned_df = articles_df.filter(in_scope).withColumns(numeric_columns)
    return cleaned_df.select("article_id", *schemas.MASTER_COLUMNS).distinct()


def join_article_master(
    lines_df: DataFrame, articles_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left-join each pick line to every master row of its article.

    Both sides are limited to one company and group, which leaves the article as the join key. The
    master grows with the business, so there is no broadcast hint: Spark broadcasts it while its
    size allows. Once both sides are large, the join is salted to handle skew from best sellers.
    """
    return join_prepared_master(lines_df, prepare_article_master(articles_df, settings))


def join_prepared_master(lines_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Join like :func:`join_article_master`, given the output of :func:`prepare_article_master`."""
    if is_large(master_df) and is_large(lines_df):
        return _join_master(
            *salt_join_inputs(lines_df, master_df, "article_id"), SLICE_COLUMN
        )
    return _join_master(lines_df, master_df)


def _join_master(
    lines_df: DataFrame, master_df: DataFrame, *extra_keys: str
) -> DataFrame:
    joined_df = lines_df.join(master_df, ["article_id", *extra_keys], "left").drop(
        *extra_keys
    )
    extra_columns = [
        name for name in joined_df.columns if name not in schemas.POSITIONS.names
    ]
    return joined_df.select(*schemas.POSITIONS.names, *extra_columns)


def _select_line_keys(
    picks_df: DataFrame, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Select the deduplication keys of accepted picks. Time stays packed for a cheaper shuffle."""
    return (
        accepted_picks(picks_df, settings)
        .withColumns(_key_columns())
        .select(*_LINE_KEYS, *extra_columns)
    )


@built_once
def _key_columns() -> dict[str, Column]:
    return {
        "time_packed": stamps.truncate_to_minute(col("time_packed")),
        # The streaming state store compares keys byte by byte; adding zero normalizes -0.0 to 0.0.
        "quantity": finite(col("quantity")) + 0.0,
    }


@built_once
def _pick_date() -> Column:
    return stamps.packed_date(date_packed())


@built_once
def _line_columns() -> dict[str, Column]:
    packed_time = col("time_packed")
    return {
        "pick_hour": stamps.packed_hour(packed_time),
        "pick_minute": stamps.packed_minute(packed_time),
        "quantity": finite(col("quantity")),
    }
