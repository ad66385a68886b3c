"""Quality checks that flag samples and entities with unreliable measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.analysis.levels import (
    Panel,
    assay_grouping,
    lookup_by_layer,
    centered_level,
    compute_levels,
    partition_lists_by_subject,
)
from assaylake.functions.numbers import finite, safe_divide, robust_z
from assaylake.operators.quantiles import medians, with_median_and_mad
from assaylake.operators.regroup import concat_lists_by_key
from assaylake.operators.reshape import optimization_barrier
from assaylake.operators.skew import (
    Grouping,
    explode_part_ids,
    order_keys_for_sort,
    lookup,
)
from assaylake.operators.vectors import (
    subtract_vectors,
    dot,
    length,
    assemble_vectors,
    sum_vectors,
    vector_from_lists,
    fill_nulls_with_zero,
)
from assaylake.schema import ASSAY_KEY, ENTITY_KEY
from assaylake.workspace import materialize

_SUBJECT_KEYS = ["layer", "subject_id"]


def sample_quality(measurements: DataFrame, z_threshold: float = 3.5) -> DataFrame:
    """Classify each sample in each layer as ``ok``, ``outlier`` or ``failed`` by its median level.

    A failed sample has no usable value. An outlier's median is more than ``z_threshold`` robust
    standard deviations from that of the layer's other samples, as is typical of a degraded sample.
    """
    medians_df = medians(
        compute_levels(measurements),
        assay_grouping(measurements),
        F.col("level"),
        "median_level",
    )
    medians_df = medians_df.withColumnRenamed("n_values", "n_entities")
    assays_df = materialize(
        measurements.select(*ASSAY_KEY)
        .distinct()
        .join(medians_df, list(ASSAY_KEY), "left")
        .fillna(0, "n_entities")
    )
    z_score = robust_z(F.col("median_level") - F.col("median"), F.col("mad"))
    status = (
        F.when(F.col("n_entities") == 0, "failed")
        .when(F.abs(z_score) > z_threshold, "outlier")
        .otherwise("ok")
    )
    with_stats_df = with_median_and_mad(
        assays_df, Grouping.measure(assays_df, ["layer"]), "median_level"
    )
    return with_stats_df.select(
        *assays_df.columns, z_score.alias("robust_z"), status.alias("status")
    )


def pooled_control_variation(
    measurements: DataFrame, control_id: str, max_cv: float = 0.3
) -> DataFrame:
    """Compute each entity's coefficient of variation (CV) in pooled control runs and in study samples.

    The control is the same material in every run, so its variation is technical noise. An entity is
    reliable if its control CV is at most ``max_cv``.
    """
    is_control = F.col("sample_id") == control_id
    control_value = F.when(is_control, finite("abundance"))
    study_value = F.when(~is_control, finite("abundance"))

    def compute_cv(value: Column) -> Column:
        return F.stddev_samp(value) / F.when(F.avg(value) > 0, F.avg(value))

    return (
        measurements.groupBy(*ENTITY_KEY)
        .agg(
            F.count(control_value).alias("n_control"),
            F.count(study_value).alias("n_study"),
            compute_cv(control_value).alias("control_cv"),
            compute_cv(study_value).alias("study_cv"),
        )
        .withColumn("reliable", F.col("control_cv") <= max_cv)
    )


def detect_sample_swaps(
    levels: DataFrame, samples: DataFrame, min_similarity: float = 0.2
) -> DataFrame:
    """Flag samples whose profile has low cosine similarity to their subject's other samples.

    The leave-one-out vector is the subject's total minus the sample itself, so the cost is linear in
    the number of samples per subject. A subject needs at least three profiles in the layer.
    """
    levels = materialize(levels)
    panel = Panel.of_levels(levels)
    indexed_df = lookup(
        levels.dropna(subset="layer"), panel.entities, ENTITY_KEY, "left"
    )
    cells_df = indexed_df.select(
        *ASSAY_KEY, "position", centered_level().alias("value")
    )
    sample_subjects_df = (
        samples.dropna(subset="subject_id")
        .groupBy("sample_id", "subject_id")
        .agg(F.count("*").alias("n_listed"))
    )
    unskewed_df, skewed_df = partition_lists_by_subject(
        cells_df, sample_subjects_df, least_cells=panel.total_width
    )
    keys = ["n_listed", *_SUBJECT_KEYS, "sample_id"]
    width = lookup_by_layer(panel.widths)
    vectors_df = concat_lists_by_key(
        unskewed_df, keys, ["position", "value"]
    ).withColumn("values", vector_from_lists(width))
    with_totals_df = _with_colocated_totals(_build_sample_profiles(vectors_df))
    if skewed_df is not None:
        profiles_df = materialize(
            _build_sample_profiles(
                assemble_vectors(skewed_df, keys, F.col("value"), width)
            )
        )
        with_totals_df = with_totals_df.unionByName(
            lookup(
                profiles_df,
                materialize(sum_vectors(profiles_df, _SUBJECT_KEYS)),
                _SUBJECT_KEYS,
            )
        )
    n_others = F.col("n_vectors") - 1
    scalar_projection = safe_divide(
        dot("values", "others") / n_others, length("values")
    )
    similarity = safe_divide(scalar_projection, length("others") / n_others)
    return (
        with_totals_df.where(F.col("n_vectors") > 2)
        .withColumn("others", subtract_vectors("total", "values"))
        .select(
            *ASSAY_KEY,
            "subject_id",
            n_others.alias("n_others"),
            similarity.alias("similarity"),
        )
        .withColumn(
            "suspect", F.coalesce(F.col("similarity") < min_similarity, F.lit(False))
        )
    )


def _build_sample_profiles(vectors: DataFrame) -> DataFrame:
    """Return one zero-filled profile per occurrence of a sample in the samples table."""
    exploded_df = vectors.withColumn("listing", explode_part_ids(F.col("n_listed")))
    return exploded_df.select(
        *_SUBJECT_KEYS, "sample_id", fill_nulls_with_zero("values").alias("values")
    )


def _with_colocated_totals(profiles: DataFrame) -> DataFrame:
    """Add per-subject ``n_vectors`` and ``total`` for unskewed subjects whose profiles are already colocated."""
    grouped_df = profiles.groupBy(*order_keys_for_sort(_SUBJECT_KEYS)).agg(
        F.count("*").alias("n_vectors"),
        F.collect_list(F.struct("sample_id", "values")).alias("members"),
    )
    vectors = F.col("members.values")
    remaining_vectors = F.slice(vectors, 2, F.size(vectors))
    total = F.aggregate(
        remaining_vectors,
        vectors[0],
        lambda acc, vector: F.zip_with(acc, vector, lambda a, b: a + b),
    )
    totals_df = grouped_df.withColumn("total", optimization_barrier(total))
    return totals_df.select(*_SUBJECT_KEYS, "n_vectors", "total", F.inline("members"))
