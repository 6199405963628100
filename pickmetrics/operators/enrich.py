"""Enrichment of positions into the detail table, from which every KPI is computed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from pickmetrics.functions import measures
from pickmetrics.functions.reuse import built_once
from pickmetrics.operators.extract import join_article_master
from pickmetrics.operators.normalize import fill_text
from pickmetrics.operators.tours import join_tour_lookup
from pickmetrics.settings import DEFAULTS, Settings


def enrich_positions(
    positions_df: DataFrame,
    lookup_df: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the detail table by adding segment, keys, measures and tour data to each position."""
    keyed_df = tag_segment(positions_df, settings).withColumns(_key_columns())
    with_measures_df = keyed_df.withColumns(_size_columns()).withColumns(
        _effort_columns()
    )
    return join_tour_lookup(with_measures_df, lookup_df)


def enrich_pick_lines(
    lines_df: DataFrame,
    articles_df: DataFrame,
    lookup_df: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build detail rows from already deduplicated pick lines, preserving extra columns."""
    positions_df = fill_text(join_article_master(lines_df, articles_df, settings))
    return enrich_positions(positions_df, lookup_df, settings)


def tag_segment(positions_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the reporting ``segment`` and ``segment_no``."""
    segment = lit(settings.segment)
    if settings.all_sites:
        segment = when(col("site") == settings.site, segment).otherwise(col("site"))
    return positions_df.withColumns(
        {"segment": segment, "segment_no": lit(settings.segment_no)}
    )


@built_once
def _key_columns() -> dict[str, Column]:
    key_parts = {
        "container_order_key": ("container_id", "order_id", "segment_no"),
        "stop_list_key": ("stop_id", "pick_list_id"),
    }
    return {
        key: measures.composite_key(*map(col, names))
        for key, names in key_parts.items()
    }


@built_once
def _size_columns() -> dict[str, Column]:
    volume_inputs = map(col, ("quantity", "pack_size", "piece_volume", "pack_volume"))
    return {
        "line_volume": measures.line_volume(*volume_inputs),
        "level_value": measures.level_value(col("level_code")),
    }


@built_once
def _effort_columns() -> dict[str, Column]:
    quantity, pack_size, level = map(col, ("quantity", "pack_size", "level_value"))
    return {
        "picks": measures.pick_count(quantity, pack_size, level),
        "unpacked": measures.unpacked_flag(pack_size, level),
    }
