"""Cohort summary statistics, plot data and case-control matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.analysis.levels import measurements_with_samples, samples_with_subjects
from assaylake.functions.numbers import finite, floor_to_multiple, is_finite
from assaylake.operators.nearest import nearest_points
from assaylake.operators.ordered import top_k_per_group
from assaylake.operators.quantiles import medians_by_counting
from assaylake.schema import CELL_KEY, LAYERS, CLINICAL_MEASURES, SUBJECTS

FACTORS = ("race", "sex", "insulin_status")

_GRID_CELL_KEYS = ["age_low", "bmi_low"]


def finite_measures() -> Column:
    """Explode a subject into one row per ``measure``, with ``clinical_value`` set to null unless finite."""
    pairs = [
        F.struct(F.lit(name).alias("measure"), finite(name).alias("clinical_value"))
        for name in CLINICAL_MEASURES
    ]
    return F.inline(F.array(*pairs))


def cohort_characteristics(subjects: DataFrame) -> DataFrame:
    """Summarise each clinical measure overall and by factor (the baseline characteristics, or "Table 1")."""
    groups = [
        F.struct(F.lit(name).alias("factor"), F.col(name).alias("group_value"))
        for name in ["all", *FACTORS]
    ]
    # A placeholder row ensures the "all" group appears even when the cohort is empty.
    placeholder = subjects.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("factor")
    )
    values = (
        subjects.withColumn("all", F.lit(None).cast("string"))
        .select("subject_id", *CLINICAL_MEASURES, F.inline(F.array(*groups)))
        .unionByName(placeholder, allowMissingColumns=True)
        .select("*", finite_measures())
        .withColumns(
            {
                "is_known": F.isnotnull("group_value"),
                "label": F.coalesce("group_value", F.lit("")),
            }
        )
    )
    keys = ["factor", "is_known", "label", "measure"]
    value = F.col("clinical_value")
    summary = values.groupBy(*keys).agg(
        F.count("subject_id").alias("n_subjects"),
        F.count(value).alias("n_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("sd_value"),
    )
    medians = medians_by_counting(values, keys, value, "median_value")
    statistics = [
        "n_subjects",
        "n_values",
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
        "sd_value",
    ]
    group_value = F.when(F.col("is_known"), F.col("label")).alias("group_value")
    return summary.join(medians, keys, "left").select(
        "factor", group_value, "measure", *statistics
    )


def subject_layer_coverage(
    subjects: DataFrame, samples: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Count each subject's samples measured in each layer, in all layers and in no layer."""
    layer_flags = measurements.groupBy("sample_id").agg(
        *(F.max((F.col("layer") == layer).cast("int")).alias(layer) for layer in LAYERS)
    )
    n_layers = sum(F.col(layer) for layer in LAYERS)
    coverage = (
        samples.join(layer_flags, "sample_id", "left")
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("n_samples"),
            *(F.sum(layer).alias(f"n_{layer}") for layer in LAYERS),
            F.count_if(n_layers == len(LAYERS)).alias("n_complete"),
            F.count_if(n_layers.isNull()).alias("n_unmeasured"),
        )
    )
    return (
        subjects.select("subject_id", "insulin_status")
        .join(coverage, "subject_id", "left")
        .fillna(0)
    )


def write_analysis_table(
    measurements: DataFrame, samples: DataFrame, subjects: DataFrame, output_path: str
) -> DataFrame:
    """Write measurements with their subject, visit and clinical columns to Parquet, and read the table back.

    The output is partitioned by layer, and ``output_path`` must not exist. Orphan records are dropped.
    Samples are joined to subjects first, so the measurements go through one join rather than two.
    """
    clinical_columns = [column for column in SUBJECTS.columns if column != "subject_id"]
    enriched = measurements_with_samples(
        measurements, samples_with_subjects(samples, subjects)
    )
    output_df = enriched.select(
        *CELL_KEY, "abundance", "subject_id", "visit_id", *clinical_columns
    )
    output_df.write.partitionBy("layer").parquet(output_path)
    return (
        output_df.sparkSession.read.schema(output_df.schema)
        .parquet(output_path)
        .select(*output_df.columns)
    )


def scatter_grid(
    subjects: DataFrame, age_width: float = 5, bmi_width: float = 2
) -> DataFrame:
    """Count subjects per age and BMI grid cell, giving a 2D histogram small enough to plot for any cohort."""
    points = _with_grid_cell(subjects, age_width, bmi_width)
    return points.groupBy(*_GRID_CELL_KEYS).agg(F.count("*").alias("n_subjects"))


def scatter_sample(
    subjects: DataFrame,
    points_per_cell: int = 5,
    age_width: float = 5,
    bmi_width: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Draw a sample stratified by grid cell, weighting each point by the number of subjects it represents.

    Unlike simple random sampling, this preserves sparse regions of the plot. The selection depends
    only on the seed and the subject IDs.
    """
    points = _with_grid_cell(subjects, age_width, bmi_width)
    hash_order = [F.xxhash64(F.lit(seed), "subject_id"), "subject_id"]
    sampled = top_k_per_group(
        points, _GRID_CELL_KEYS, hash_order, points_per_cell, "point_no"
    )
    weight = F.col("n_subjects") / F.least("n_subjects", F.lit(points_per_cell))
    return sampled.join(
        scatter_grid(subjects, age_width, bmi_width), _GRID_CELL_KEYS
    ).select(
        *_GRID_CELL_KEYS, "point_no", "subject_id", "age", "bmi", weight.alias("weight")
    )


def match_controls(
    subjects: DataFrame, age_scale: float = 5, bmi_scale: float = 2
) -> DataFrame:
    """Match each insulin-resistant subject to the nearest insulin-sensitive subject of the same sex.

    Distance is Euclidean after dividing age and BMI by the given scales. Controls are matched with replacement.
    """

    def select_points(status: str) -> DataFrame:
        return (
            _filter_finite_age_and_bmi(subjects)
            .where(F.col("insulin_status") == status)
            .select(
                "subject_id", "sex", F.col("age") / age_scale, F.col("bmi") / bmi_scale
            )
            .toDF("id", "group", "x", "y")
        )

    cases = select_points("IR")
    matched = cases.select("id").join(
        nearest_points(cases, select_points("IS")), "id", "left"
    )
    return matched.toDF("case_id", "control_id", "distance")


def _filter_finite_age_and_bmi(subjects: DataFrame) -> DataFrame:
    return subjects.where(is_finite("age") & is_finite("bmi"))


def _with_grid_cell(
    subjects: DataFrame, age_width: float, bmi_width: float
) -> DataFrame:
    return _filter_finite_age_and_bmi(subjects).withColumns(
        {
            "age_low": floor_to_multiple(F.col("age"), age_width),
            "bmi_low": floor_to_multiple(F.col("bmi"), bmi_width),
        }
    )
