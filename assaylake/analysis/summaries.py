"""Summaries of the measurements by entity, sample and subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.analysis.levels import (
    SERIES_KEYS,
    common_entities,
    measurements_with_samples,
    with_layer_sizes,
)
from assaylake.functions.numbers import finite, is_finite, is_not_null_or_nan
from assaylake.operators.bitmaps import count_distinct_per_number
from assaylake.operators.ordered import top_k_per_group
from assaylake.operators.quantiles import order_statistics, tail_ranks
from assaylake.operators.skew import (
    Grouping,
    colocate,
    order_keys_for_sort,
    lookup,
    reduce_colocated,
)
from assaylake.schema import ASSAY_KEY, CELL_KEY, ENTITY_KEY
from assaylake.workspace import materialize

# A rank error of 0.1 percent, and a standard error of about 1.2 percent in distinct counts.
_QUANTILE_ACCURACY = 1000
_DISTINCT_SKETCH_BITS = 13


def entity_summary(measurements: DataFrame) -> DataFrame:
    """Per entity, in what share of its layer's samples it is detected, and how its values spread."""
    value = F.col("value")
    spread = {
        "min_abundance": F.min,
        "max_abundance": F.max,
        "mean_abundance": F.avg,
        "sd_abundance": F.stddev_samp,
    }
    entities = materialize(
        measurements.withColumn("value", finite("abundance"))
        .groupBy(*ENTITY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(value).alias("n_finite"),
            *(statistic(value).alias(name) for name, statistic in spread.items()),
        )
        # Entities of one layer that are about equally frequent tend to be in the same samples.
        .sortWithinPartitions("layer", "n_rows")
        .withColumn("entity_no", F.monotonically_increasing_id())
    )
    detections = lookup(
        _filter_detected(measurements),
        entities.select(*ENTITY_KEY, "entity_no"),
        ENTITY_KEY,
    )
    detected = count_distinct_per_number(
        detections, "entity_no", "sample_id", "n_detected"
    )
    entities = entities.join(detected, "entity_no", "left").fillna(0, "n_detected")
    rate = (F.col("n_detected") / F.col("n_layer_samples")).alias("detection_rate")
    return with_layer_sizes(entities, measurements).select(
        *ENTITY_KEY, "n_rows", "n_finite", "n_detected", rate, *spread
    )


def subject_entity_maxima(measurements: DataFrame, samples: DataFrame) -> DataFrame:
    """Each subject's highest abundance of every entity, with the (first) visit that showed it."""
    abundance = F.col("abundance")
    numbers = measurements.withColumn(
        "abundance", F.when(is_not_null_or_nan(abundance), abundance)
    )
    highest_first = F.when(abundance.isNotNull(), F.struct(-abundance, "visit_id"))
    return (
        reduce_colocated(numbers, CELL_KEY, ["sample_id"], abundance=F.max)
        .join(samples, "sample_id")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(abundance).alias("max_abundance"),
            F.min(highest_first)["visit_id"].alias("visit_id"),
            F.count("*").alias("n_samples"),
        )
    )


def top_entities_per_sample(measurements: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities with the greatest finite abundance in each layer of each sample."""

    def top(rows: DataFrame) -> DataFrame:
        highest = rows.groupBy(*CELL_KEY).agg(F.max("abundance").alias("abundance"))
        return top_k_per_group(
            highest, ASSAY_KEY, [F.desc("abundance"), "entity_id"], k, "position"
        )

    values = measurements.where(is_finite("abundance")).select(*CELL_KEY, "abundance")
    ranked = top(
        colocate(values, ASSAY_KEY, shrink=lambda heavy: top(heavy).drop("position"))
    )
    return ranked.select(*ASSAY_KEY, "position", "entity_id", "abundance")


def most_variable_entities(levels: DataFrame, k: int = 20) -> DataFrame:
    """Each layer's ``k`` common entities whose level varies most between samples."""
    moments = [
        F.avg("level").alias("mean_level"),
        F.var_samp("level").alias("level_variance"),
    ]
    varying = common_entities(materialize(levels), *moments).where(
        F.col("n_samples") > 1
    )
    # Equal variances that were summed in different orders must still tie.
    order = [F.round("level_variance", 12).desc(), "entity_id"]
    ranked = top_k_per_group(varying, ["layer"], order, k, "position")
    return ranked.select(
        "layer", "position", "entity_id", "n_samples", "mean_level", "level_variance"
    )


def approx_ranges(measurements: DataFrame) -> DataFrame:
    """Each entity's median and central 95 percent range, from sketches built in one scan."""
    quantiles = {"p025": 0.025, "p500": 0.5, "p975": 0.975}
    sketch = F.percentile_approx(
        "abundance", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    estimates = [sketch[index].alias(name) for index, name in enumerate(quantiles)]
    values = measurements.where(is_finite("abundance"))
    ranges = values.groupBy(*order_keys_for_sort(ENTITY_KEY)).agg(
        F.count("*").alias("n_values"), *estimates
    )
    return ranges.select(*ENTITY_KEY, "n_values", *quantiles)


def exact_ranges(
    measurements: DataFrame, tail_percent: int = 1, min_values: int = 30
) -> DataFrame:
    """Each well-measured entity's ``range_low`` and ``range_high``, cutting a tail off each end."""
    values = measurements.where(is_finite("abundance"))
    low, high = tail_ranks(tail_percent)
    ranges = order_statistics(
        values,
        Grouping.measure(values, ENTITY_KEY),
        F.col("abundance"),
        range_low=low,
        range_high=high,
    )
    return ranges.where(F.col("n_values") >= min_values).drop("n_values")


def approx_distinct_coverage(measurements: DataFrame, samples: DataFrame) -> DataFrame:
    """In about how many samples and subjects each entity, each layer and anything was detected.

    Only the entities' sketches are built from rows; the coarser grains merge those.
    """
    counted = {"n_samples": "sample_id", "n_subjects": "subject_id"}
    # The sketch would skip an empty id, but not its hash.
    sketches = [
        F.hll_sketch_agg(F.xxhash64(key), _DISTINCT_SKETCH_BITS).alias(key)
        for key in counted.values()
    ]
    grains = "stack(3, 'entity', layer, entity_id, 'layer', layer, '', 'study', '', '')"
    return (
        measurements_with_samples(
            _filter_detected(measurements), samples.select(*counted.values())
        )
        .groupBy(*order_keys_for_sort(ENTITY_KEY))
        .agg(F.count("*").alias("n_rows"), *sketches)
        .select(F.expr(grains).alias("grain", *ENTITY_KEY), "n_rows", *counted.values())
        .groupBy("grain", *ENTITY_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(key)).alias(name)
                for name, key in counted.items()
            ),
        )
    )


def _filter_detected(measurements: DataFrame) -> DataFrame:
    return measurements.where(is_finite("abundance") & (F.col("abundance") > 0))
