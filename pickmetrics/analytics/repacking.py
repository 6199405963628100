"""Bin-packing estimate of the number of containers needed for each stop's delivery."""

import heapq
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DELIVERY_KEYS = ["pick_date", "stop_id"]
# Allows filling a container to exactly its capacity despite floating-point error in the volumes.
_TOLERANCE_LITRES = 1e-9
_ROWS_PER_BATCH = 10_000


def container_repack_estimate(
    detail: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare containers used with those needed by first-fit decreasing, per day and stop.

    Bin packing is inherently sequential, so Spark does the preprocessing: it counts oversize
    positions (one container each), aggregates the rest to a count per distinct volume and sorts
    them. The packer streams over the counts and never holds a delivery's positions in memory.
    """
    capacity = settings.container_litres + _TOLERANCE_LITRES
    volume = col("line_volume")
    packable = detail.filter(
        (volume > 0) & (col("stop_id") != "") & (col("container_id") != "")
    )
    items = materialize(
        packable.select(*_DELIVERY_KEYS, "container_id", volume), "items"
    )

    deliveries = items.groupBy(*_DELIVERY_KEYS).agg(
        count("*").alias("positions"),
        F.sum(volume).alias("volume"),
        count_distinct("container_id").alias("containers_used"),
        count_if(volume > capacity).alias("oversize_positions"),
    )
    packed = (
        items.filter(volume <= capacity)
        .groupBy(*_DELIVERY_KEYS, volume)
        .count()
        .repartition(*_DELIVERY_KEYS)
        .sortWithinPartitions(*_DELIVERY_KEYS, volume.desc())
        .mapInArrow(
            lambda batches: _pack_deliveries(batches, capacity),
            "pick_date date, stop_id string, packed long",
        )
    )
    containers_needed = coalesce("packed", lit(0)) + col("oversize_positions")
    return deliveries.join(packed, _DELIVERY_KEYS, "left").select(
        *_DELIVERY_KEYS,
        "positions",
        "volume",
        "containers_used",
        containers_needed.alias("containers_needed"),
        "oversize_positions",
    )


def first_fit_decreasing(
    volume_counts: Iterable[tuple[float, int]], capacity: float
) -> int:
    """Count the containers needed for ``(volume, count)`` pairs sorted by descending volume.

    Adjacent containers with the same load are run-length encoded, so runtime depends on the number
    of distinct volumes rather than on the counts. Because volumes only decrease, a run with room
    for one volume stays in the ``available`` heap until an item is added to it.
    """
    num_containers = 0
    available: list[tuple[int, int, float]] = []
    pending: list[tuple[float, int, int]] = []
    for volume, remaining in volume_counts:
        while pending and pending[0][0] + volume <= capacity:
            load, start, length = heapq.heappop(pending)
            heapq.heappush(available, (start, length, load))
        while remaining:
            is_new = not available
            start, length, load = (
                (num_containers, remaining, 0.0) if is_new else heapq.heappop(available)
            )
            items_per_container = max(
                1, int(min(remaining, (capacity - load) / volume))
            )
            num_filled = min(length, remaining // items_per_container)
            remaining -= num_filled * items_per_container
            heapq.heappush(
                pending, (load + items_per_container * volume, start, num_filled)
            )
            if is_new:
                num_containers += num_filled
            elif num_filled < length:
                heapq.heappush(
                    available, (start + num_filled, length - num_filled, load)
                )
    return num_containers


def _pack_deliveries(
    batches: Iterator[pa.RecordBatch], capacity: float
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in batch)
        )
    )
    results = (
        (
            *delivery_key,
            first_fit_decreasing(map(itemgetter(2, 3), delivery_rows), capacity),
        )
        for delivery_key, delivery_rows in groupby(rows, key=itemgetter(0, 1))
    )
    while chunk := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), names=[*_DELIVERY_KEYS, "packed"]
        )
