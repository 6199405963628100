"""Derived columns for a position (order line): volume, pick count and keys."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, right, substring, when

from pickmetrics.functions.arithmetic import guarded_ratio
from pickmetrics.functions.parsing import blank_if_null, finite, to_number

CUBIC_CM_PER_LITRE = 1000
# A level code's last seven characters hold the pieces per pick; a tour's prefix is its lookup key.
LEVEL_VALUE_LENGTH = 7
TOUR_KEY_LENGTH = 2


def line_volume(
    quantity: Column, pack_size: Column, piece_volume: Column, pack_volume: Column
) -> Column:
    """Return litres picked, from piece volume below one full pack, else prorated pack volume."""
    by_piece = piece_volume * quantity
    by_pack = guarded_ratio(quantity, pack_size) * pack_volume
    return finite(
        when(quantity < pack_size, by_piece).otherwise(by_pack) / CUBIC_CM_PER_LITRE
    )


def level_value(level_code: Column) -> Column:
    """Parse the pieces per pick from a shelf level code, or null if its suffix is not numeric."""
    return to_number(right(level_code, lit(LEVEL_VALUE_LENGTH)))


def pick_count(quantity: Column, pack_size: Column, level: Column) -> Column:
    """Return the number of picks: one per piece from an opened pack, else one per level unit."""
    unit_picks = finite(guarded_ratio(quantity, level))
    return when(level < pack_size, quantity).when(level >= pack_size, unit_picks)


def unpacked_flag(pack_size: Column, level: Column) -> Column:
    """Return whether the pack had to be opened because its size exceeds the pieces per pick."""
    return when(level == 0, pack_size > 0).otherwise(
        guarded_ratio(pack_size, level) > 1
    )


def tour_prefix(tour: Column) -> Column:
    """Extract the join key for the tour lookup."""
    return substring(tour, 1, TOUR_KEY_LENGTH)


def composite_key(*parts: Column) -> Column:
    """Concatenate the parts with '_'. Null parts become '' instead of being skipped."""
    return concat_ws("_", *map(blank_if_null, parts))


def history_key(day: Column, segment: Column, hour: Column) -> Column:
    """Build the ID of an hourly history row, such as '2024-03-05_MOK_8_9'."""
    return composite_key(day, segment, hour, hour + 1)
