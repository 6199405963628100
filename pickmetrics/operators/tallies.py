"""Exact KPI aggregation of the detail table by arbitrary grouping keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    grouping_id,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from pickmetrics import schemas
from pickmetrics.functions.arithmetic import alias_columns, sum_columns
from pickmetrics.functions.kpis import (
    get_distinct_id_columns,
    id_tallies,
    kpi,
    position_tallies,
)
from pickmetrics.settings import DEFAULTS, Settings
from pickmetrics.sizing import is_large, num_tasks_for_files
from pickmetrics.workspace import materialize_in_small_tasks

KPI_INPUTS = (
    "line_volume",
    "picks",
    "unpacked",
    "tour_category",
    "container_id",
    "pick_list_id",
    "stop_id",
)
# Name of the tour category column in legacy detail schemas.
_LEGACY_CATEGORY_COLUMN = "ab"
# Position-level aggregates required for every id column.
_SHARED_AGGREGATES = ("positions", "volume")
_BUCKETS_PER_TASK = 64


def compute_kpis_by(
    detail: DataFrame,
    keys: Sequence[str],
    kpis: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the given KPIs, unrounded, from the detail table grouped by ``keys``."""
    kpi_exprs = {name: kpi(name, settings) for name in kpis}
    return aggregate_kpi_inputs(detail, keys, kpis, settings).select(
        *keys, *alias_columns(kpi_exprs)
    )


def aggregate_kpi_inputs(
    detail: DataFrame,
    keys: Sequence[str],
    kpis: Sequence[str],
    settings: Settings = DEFAULTS,
    groupings: Sequence[Sequence[str]] | None = None,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Compute the aggregates required by ``kpis``, grouped by ``keys``.

    Positions are pre-aggregated to one row per combination of container, pick list and stop. Only
    that much smaller result is replicated for each id column and grouping set. Partial aggregation
    before the shuffle prevents skew from a large day, container or stop. For large tables, the id
    aggregates are computed eagerly, with a task count that scales with the input.

    Args:
        groupings: Grouping sets (subsets of ``keys``) to compute in the same pass. ``total_mask``
            identifies each set: it has a bit set for each rolled-up key, with the last key as the
            least significant bit.
        expected: Key values to include in the output even if they have no positions.
    """
    ids = get_distinct_id_columns(kpis)
    additive_exprs = position_tallies(settings)
    pre_aggregated = (
        add_missing_columns(detail, settings)
        .groupBy(*keys, *ids)
        .agg(*alias_columns(additive_exprs))
    )
    if expected is not None:
        pre_aggregated = pre_aggregated.unionByName(expected, allowMissingColumns=True)

    has_many_ids = bool(ids) and is_large(detail)
    aggregate_fn = _sum_per_id_repartitioned if has_many_ids else _sum_per_id
    sums_per_id = aggregate_fn(
        pre_aggregated, keys, ids, groupings or [keys], list(additive_exprs)
    )

    agg_exprs = {
        name: expr(f"sum({name}) FILTER (WHERE is_first_kind)")
        for name in additive_exprs
    }
    for name in ids:
        agg_exprs.update(id_tallies(name))
    totals = sums_per_id.groupBy("total_mask", *keys).agg(*alias_columns(agg_exprs))
    return materialize_in_small_tasks(totals, "tallies") if has_many_ids else totals


def add_missing_columns(detail: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add defaults for columns missing from a legacy detail schema.

    A missing input column is filled with nulls, so every KPI that depends on it is null. If the
    segment column is missing, all rows are assigned to the main segment.
    """
    input_cols = {name.lower() for name in detail.columns}
    default_exprs = {
        name: lit(None).cast(schemas.DETAIL[name].dataType)
        for name in KPI_INPUTS
        if name not in input_cols
    }
    if "tour_category" in default_exprs and _LEGACY_CATEGORY_COLUMN in input_cols:
        default_exprs["tour_category"] = col(_LEGACY_CATEGORY_COLUMN)
    if "segment" not in input_cols:
        default_exprs["segment"] = lit(settings.segment)
    return detail.withColumns(default_exprs) if default_exprs else detail


def _sum_per_id(
    condensed: DataFrame,
    keys: Sequence[str],
    ids: Sequence[str],
    groupings: Sequence[Sequence[str]],
    amounts: Sequence[str],
) -> DataFrame:
    """Sum ``amounts`` per id and grouping set, adding ``total_mask`` and ``is_first_kind``."""
    id_sets = [[name] for name in ids] or [[]]
    grouping_sets = [
        [*grouping, *id_set] for grouping in groupings for id_set in id_sets
    ]
    # Each id column covers all positions, so total them from the first only to avoid overcounting.
    is_first_id_col = F.grouping(ids[0]) == 0 if ids else lit(True)
    return condensed.groupingSets(grouping_sets, *keys, *ids).agg(
        shiftright(grouping_id(), len(ids)).cast("int").alias("total_mask"),
        is_first_id_col.alias("is_first_kind"),
        *sum_columns(amounts),
    )


def _sum_per_id_repartitioned(
    condensed: DataFrame,
    keys: Sequence[str],
    ids: Sequence[str],
    groupings: Sequence[Sequence[str]],
    amounts: Sequence[str],
) -> DataFrame:
    """Large-table variant of :func:`_sum_per_id` that expands grouping sets after the shuffle.

    The task count is set explicitly, because Spark would size tasks from the rows before expansion.
    """
    common_keys = [
        key for key in keys if all(key in grouping for grouping in groupings)
    ]
    num_tasks = num_tasks_for_files(condensed, copies=len(groupings))

    id_kind = col("id_kind")
    id_kind_by_col = {name: 0 for name in amounts if name not in _SHARED_AGGREGATES}
    id_kind_by_col |= {name: index for index, name in enumerate(ids)}
    partitioned = (
        condensed.withColumn("id_kind", explode(lit(list(range(len(ids))))))
        .withColumns(
            {
                name: when(id_kind == index, col(name))
                for name, index in id_kind_by_col.items()
            }
        )
        # Partition by a hash bucket: Spark loses track of partitioning by keys if one is a constant.
        .withColumn(
            "bucket",
            pmod(xxhash64(*common_keys, *ids), lit(num_tasks * _BUCKETS_PER_TASK)),
        )
        .repartition(num_tasks, "bucket")
    )

    key_bits = {
        key: 1 << index
        for index, key in enumerate(reversed(keys))
        if key not in common_keys
    }
    masks = [
        sum(key_bits[key] for key in key_bits if key not in grouping)
        for grouping in groupings
    ]
    is_grouping_key = {
        key: col("total_mask").bitwiseAND(bit) == 0 for key, bit in key_bits.items()
    }
    return (
        partitioned.withColumn("total_mask", explode(lit(masks)))
        .withColumns({key: when(is_grouping_key[key], col(key)) for key in key_bits})
        .groupBy("bucket", "total_mask", id_kind, *keys, *ids)
        .agg((id_kind == 0).alias("is_first_kind"), *sum_columns(amounts))
    )
