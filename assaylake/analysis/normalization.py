"""Normalization methods that correct for differences in sample loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.analysis.levels import compute_amounts, assay_grouping, common_entities
from assaylake.functions.numbers import is_finite, log_level
from assaylake.operators.ordered import (
    group_size,
    group_sum,
    next_value,
    row_number,
    with_mean_ranks,
    with_row_numbers,
    with_window_columns,
)
from assaylake.operators.polish import BYTES_PER_COLUMN, polish
from assaylake.operators.quantiles import (
    LOWER_MIDDLE,
    lower_medians,
    medians,
    order_statistics,
)
from assaylake.operators.regroup import collect_lists, repartition_unskewed
from assaylake.operators.reshape import union_all
from assaylake.operators.skew import Grouping, lookup, lookup_with_hot_key_broadcast
from assaylake.schema import ASSAY_KEY, CELL_KEY, ENTITY_KEY
from assaylake.workspace import materialize, materialize_and_release

# The partial aggregate, final aggregate and window sort hold a task's rows at once; their indexes add about one copy.
_COPIES_PER_TASK = 4


def measurements_per_million(measurements: DataFrame) -> DataFrame:
    """Apply ``normalize_per_million`` to measurements, keeping task size independent of study size.

    Most samples have about one run per cell, so map-side aggregation would fill each task's memory and barely
    reduce the shuffle. Their rows are shuffled once, unaggregated; only skewed samples are pre-aggregated.
    """
    unskewed, skewed = repartition_unskewed(measurements, ASSAY_KEY, _COPIES_PER_TASK)
    scaled = normalize_per_million(compute_amounts(unskewed), Grouping(ASSAY_KEY))
    return scaled.unionByName(
        normalize_per_million(materialize(compute_amounts(skewed)))
    )


def normalize_per_million(
    amounts: DataFrame, by_assay: Grouping | None = None
) -> DataFrame:
    """Scale amounts to parts per million within each sample and layer. ``by_assay`` is computed if omitted."""
    by_assay = by_assay or assay_grouping(amounts)
    with_totals = with_window_columns(
        amounts, by_assay, ["entity_id"], total=group_sum(F.col("amount"))
    )
    scaled = with_totals.select(
        *amounts.columns, (F.try_divide("amount", "total") * 1e6).alias("per_million")
    )
    return scaled.withColumn("log_per_million", log_level(F.col("per_million")))


def median_ratio_factors(amounts: DataFrame) -> DataFrame:
    """Compute each sample's size factor as its median ratio to the entities' geometric means.

    This is the estimator of Anders and Huber (2010), restricted to entities that are positive in at
    least half of the samples. Unlike total-sum scaling, it is robust to a few dominant entities.
    """
    amounts = materialize(amounts)
    is_positive = F.col("amount") > 0
    geometric_means = (
        common_entities(
            amounts,
            F.count_if(is_positive).alias("n_positive"),
            F.exp(F.avg(F.when(is_positive, F.log("amount")))).alias("geometric_mean"),
        )
        .where(2 * F.col("n_positive") >= F.col("n_layer_samples"))
        .select(*ENTITY_KEY, "geometric_mean")
    )
    ratio = F.when(is_positive, F.col("amount") / F.col("geometric_mean"))
    return (
        lookup(amounts, materialize(geometric_means), ENTITY_KEY, "left")
        .groupBy(*ASSAY_KEY)
        .agg(F.count(ratio).alias("n_ratios"), F.median(ratio).alias("size_factor"))
    )


def quantile_normalize(measurements: DataFrame, n_grid_points: int = 101) -> DataFrame:
    """Replace each abundance with the layer's mean abundance at the same within-sample quantile.

    Samples have different numbers of entities, so their quantile curves are averaged on a common
    grid. Replicate runs are first reduced to their lower median.
    """
    runs = measurements.where(is_finite("abundance")).select(*CELL_KEY, "abundance")
    by_assay, by_cell = Grouping.measure_together(runs, ASSAY_KEY, CELL_KEY)
    unskewed, skewed = by_assay.split(runs)
    unskewed = lower_medians(
        unskewed, CELL_KEY, ASSAY_KEY, "abundance", Grouping(ASSAY_KEY)
    )
    if by_assay.heavy is not None:
        skewed = _materialize_lower_medians(skewed, by_cell)
    # Recheck only skewed samples: if a sample's rows fit in one task, so do its entities.
    ranked = materialize(
        _with_ranks(unskewed, Grouping(ASSAY_KEY)).unionByName(
            _with_ranks(skewed, assay_grouping(skewed))
        )
    )
    layer_curves = F.broadcast(
        materialize(_mean_quantile_curves(ranked, n_grid_points))
    )
    quantile = F.coalesce(F.try_divide(F.col("rank") - 1, F.col("n") - 1), F.lit(0.5))
    normalized = _interpolate("curve", quantile).alias("normalized")
    return ranked.join(layer_curves, "layer").select(*CELL_KEY, "abundance", normalized)


def median_polish(levels: DataFrame, n_sweeps: int = 5) -> DataFrame:
    """Decompose each layer's levels into sample and entity effects using Tukey's median polish.

    Each sweep sets the entity effects, then the sample effects, to the exact median residual after
    subtracting the other effect. Medians make the fit robust to outliers and missing values.
    """
    if n_sweeps < 1:
        raise ValueError("median polish needs at least one sweep")
    levels = materialize(levels)
    entities = materialize(levels.groupBy(*ENTITY_KEY).count())
    can_broadcast = (
        entities.count() * BYTES_PER_COLUMN
        <= settings.get_broadcast_threshold(levels.sparkSession)
    )
    polish_fn = _polish_with_broadcast if can_broadcast else _polish_with_shuffle
    effect_dfs = [
        effects.select("layer", F.lit(kind), f"{kind}_id", "n_values", "effect")
        for kind, effects in zip(
            ("entity", "sample"), polish_fn(levels, entities, n_sweeps)
        )
    ]
    return union_all(
        df.toDF("layer", "kind", "member_id", "n_levels", "effect") for df in effect_dfs
    )


def _polish_with_broadcast(
    levels: DataFrame, entities: DataFrame, n_sweeps: int
) -> Sequence[DataFrame]:
    """Run median polish when entity effects are small enough to broadcast, so each sample fits in one row."""
    numbered = with_row_numbers(entities, ENTITY_KEY, "place")
    columns = materialize(
        numbered.select(
            *ENTITY_KEY, "count", (F.col("place") - 1).cast("int").alias("column")
        )
    )
    cells = lookup_with_hot_key_broadcast(levels, columns, ENTITY_KEY)
    sample_rows = materialize(
        collect_lists(cells.select(*ASSAY_KEY, "column", "level"), ASSAY_KEY)
    )
    column_effects, sample_effects = polish(sample_rows, columns.count(), n_sweeps)
    return columns.join(column_effects, "column"), sample_effects


def _polish_with_shuffle(
    levels: DataFrame, entities: DataFrame, n_sweeps: int
) -> Sequence[DataFrame]:
    # The sweeps scan and shuffle the levels many times, which is far cheaper with numeric surrogate keys.
    id_mappings = {
        "entity": _assign_surrogate_ids(entities, ENTITY_KEY, "entity"),
        "sample": _assign_surrogate_ids(levels, ASSAY_KEY, "sample"),
    }
    with_ids = lookup(
        lookup(levels, id_mappings["entity"], ENTITY_KEY),
        id_mappings["sample"],
        ASSAY_KEY,
    )
    cells = materialize(with_ids.select(*id_mappings, "level"))
    groupings = {kind: Grouping.measure(cells, [kind]) for kind in id_mappings}
    effects = {}
    with_effects = cells.withColumn("effect", F.lit(0.0))
    for kind in [*id_mappings] * n_sweeps:
        new_effects = medians(
            with_effects, groupings[kind], F.col("level") - F.col("effect"), "effect"
        )
        effects[kind] = (
            materialize_and_release(effects[kind], new_effects)
            if kind in effects
            else materialize(new_effects)
        )
        with_effects = lookup(cells, effects[kind].select(kind, "effect"), [kind])
    return [ids.join(effects[kind], kind) for kind, ids in id_mappings.items()]


def _assign_surrogate_ids(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    return materialize(
        df.select(*keys).distinct().withColumn(id_col, F.monotonically_increasing_id())
    )


def _materialize_lower_medians(runs: DataFrame, by_cell: Grouping) -> DataFrame:
    """Materialize the lower median ``abundance`` of each cell, including skewed cells, in one scan of ``runs``."""
    if by_cell.heavy is not None:
        # Computing the median of a skewed cell takes several passes.
        runs = materialize(runs)
    cell_medians = order_statistics(
        runs, by_cell, F.col("abundance"), abundance=LOWER_MIDDLE
    )
    return materialize(cell_medians.drop("n_values"))


def _with_ranks(cells: DataFrame, by_assay: Grouping) -> DataFrame:
    """Add the row number (``place``), mean ``rank``, cell count (``n``) and next abundance (``above``) per sample."""
    window_columns = {
        "place": row_number(),
        "n": group_size(),
        "above": next_value(F.col("abundance")),
    }
    # Apply the more specific ordering first so that ranking needs no additional sort.
    numbered = with_window_columns(
        cells, by_assay, ["abundance", "entity_id"], **window_columns
    )
    return with_mean_ranks(numbered, by_assay, rank="abundance")


def _mean_quantile_curves(cells: DataFrame, n_grid_points: int) -> DataFrame:
    """Average each layer's sample quantile curves into an array with one value per grid point.

    Each cell interpolates the grid points up to the next abundance (``above``), so no sample is collected.
    """
    last_point = n_grid_points - 1
    n_intervals = F.col("n") - 1
    n_below = F.col("place") - 1
    start = F.coalesce(
        F.ceil(F.try_divide(n_below * last_point, n_intervals)), F.lit(0)
    )
    next_start = F.ceil(F.try_divide(F.col("place") * last_point, n_intervals))
    end = F.least(next_start - 1, F.lit(last_point))
    fraction = F.col("point") * n_intervals / last_point - n_below
    value = (
        F.col("abundance")
        + F.coalesce(F.col("above") - F.col("abundance"), F.lit(0.0)) * fraction
    )
    means = (
        cells.withColumn(
            "point", F.explode(F.when(start <= end, F.sequence(start, end)))
        )
        .groupBy("layer", "point")
        .agg(F.avg(value).alias("mean"))
    )
    # The mean of non-decreasing curves is non-decreasing, so sorting by value also sorts by grid point.
    return means.groupBy("layer").agg(
        F.sort_array(F.collect_list("mean")).alias("curve")
    )


def _interpolate(curve_col: str, quantile: Column) -> Column:
    """Linearly interpolate at ``quantile`` in a sorted array sampled on a uniform grid from 0 to 1."""
    position = quantile * (F.size(curve_col) - 1)
    lower = F.get(curve_col, F.floor(position).cast("int"))
    upper = F.get(curve_col, F.ceil(position).cast("int"))
    return F.least(lower + (upper - lower) * (position - F.floor(position)), upper)
