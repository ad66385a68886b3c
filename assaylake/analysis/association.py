"""Associations of entities with insulin resistance, clinical measures and other entities."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.analysis.cohort import finite_measures
from assaylake.analysis.levels import (
    SERIES_KEYS,
    partition_lists_by_subject,
    samples_with_subjects,
    subject_values,
)
from assaylake.functions.distributions import t_two_sided_p
from assaylake.functions.numbers import MIN_SD, indicator, is_finite, safe_divide
from assaylake.operators.ordered import (
    group_size,
    row_number,
    running_min,
    with_mean_ranks,
    with_window_columns,
)
from assaylake.operators.quantiles import lower_medians
from assaylake.operators.regression import least_squares, scatter, scatter_matrix
from assaylake.operators.regroup import (
    explode_lists,
    collect_lists_per_batch,
    concat_lists_by_key,
    repartition_by_size,
)
from assaylake.operators.skew import Grouping, order_keys_for_sort, lookup
from assaylake.schema import CELL_KEY, ENTITY_KEY, CLINICAL_MEASURES
from assaylake.workspace import materialize

# The two insulin statuses being compared, keyed by result column suffix.
INSULIN_STATUSES = {"ir": "IR", "is": "IS"}

# In arrays, a value and its measures use less than a third of the memory they need as a row.
_ARRAY_ITEMS_PER_ROW = 3

_VALUE_AND_MEASURE_COLUMNS = ["value", *CLINICAL_MEASURES]
_VALUE_LISTS_SCHEMA = "layer string, entity_id string, " + ", ".join(
    f"{name} array<double>" for name in _VALUE_AND_MEASURE_COLUMNS
)


def filter_known_status(subjects: DataFrame) -> DataFrame:
    """Return ``subject_id`` and ``insulin_status`` for insulin-resistant and insulin-sensitive subjects."""
    known = subjects.where(F.col("insulin_status").isin(*INSULIN_STATUSES.values()))
    return known.select("subject_id", "insulin_status")


def status_groups(values: DataFrame, min_subjects: int) -> DataFrame:
    """Compute ``n``, ``mean`` and ``variance`` by status for entities with at least ``min_subjects`` in each group."""
    statistics = {"n": F.count, "mean": F.avg, "variance": F.var_samp}
    aggregates = [
        statistic(F.when(F.col("insulin_status") == status, F.col("value"))).alias(
            f"{name}_{suffix}"
        )
        for suffix, status in INSULIN_STATUSES.items()
        for name, statistic in statistics.items()
    ]
    return (
        values.groupBy(*ENTITY_KEY)
        .agg(*aggregates)
        .where(F.least("n_ir", "n_is") >= min_subjects)
    )


def welch_tests(
    levels: DataFrame, samples: DataFrame, subjects: DataFrame, min_subjects: int = 3
) -> DataFrame:
    """Run Welch's t-test of insulin-resistant against insulin-sensitive subjects for each entity."""
    values = subject_values(levels, samples, filter_known_status(subjects))
    n_ir, n_is = F.col("n_ir"), F.col("n_is")
    sem_sq_ir = F.col("variance_ir") / n_ir
    sem_sq_is = F.col("variance_is") / n_is
    mean_diff = F.col("mean_ir") - F.col("mean_is")
    t_value = safe_divide(mean_diff, F.sqrt(sem_sq_ir + sem_sq_is))
    dof = F.try_divide(
        (sem_sq_ir + sem_sq_is) ** 2,
        sem_sq_ir**2 / (n_ir - 1) + sem_sq_is**2 / (n_is - 1),
    )
    return status_groups(values, max(min_subjects, 2)).select(
        *ENTITY_KEY,
        n_ir,
        n_is,
        mean_diff.alias("log2_fold_change"),
        t_value.alias("t_value"),
        t_two_sided_p(t_value, dof).alias("p_value"),
    )


def differential_abundance(
    levels: DataFrame, samples: DataFrame, subjects: DataFrame, min_subjects: int = 3
) -> DataFrame:
    """Run ``welch_tests`` and control the false discovery rate within each layer."""
    return with_q_values(
        welch_tests(levels, samples, subjects, min_subjects), ["layer"], "entity_id"
    )


def with_q_values(
    tests: DataFrame, family_keys: Sequence[str], test_id_column: str
) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value``, computed over the non-null p-values in each test family."""
    p_value = F.col("p_value")
    keyed_tests = materialize(
        tests.withColumns({"is_tested": p_value.isNotNull(), "largest_first": -p_value})
    )
    families = Grouping.measure(keyed_tests, [*family_keys, "is_tested"])
    order_by = ["largest_first", test_id_column]
    ranked = with_window_columns(
        keyed_tests, families, order_by, n_tests=group_size(), from_top=row_number()
    )
    rank = F.col("n_tests") - F.col("from_top") + 1
    adjusted = with_window_columns(
        ranked,
        families,
        order_by,
        q_value=running_min(p_value * (F.col("n_tests") / rank)),
    )
    return adjusted.select(*tests.columns, "q_value")


def clinical_rank_correlation(
    measurements: DataFrame,
    samples: DataFrame,
    subjects: DataFrame,
    min_pairs: int = 10,
) -> DataFrame:
    """Compute Spearman's correlation of each entity's per-subject median abundance with each clinical measure.

    Each entity is ranked in memory in a single task. Entities with too many values use distributed ranking.
    """
    clinical = subjects.select("subject_id", *CLINICAL_MEASURES)
    sample_subjects = samples_with_subjects(
        samples.select("sample_id", "subject_id"), subjects.select("subject_id")
    )
    light, heavy = partition_lists_by_subject(
        measurements.where(is_finite("abundance")).select(*CELL_KEY, "abundance"),
        sample_subjects,
    )
    runs = concat_lists_by_key(
        light, ["layer", "subject_id"], ["entity_id", "abundance"]
    )
    clinical_runs = runs.join(clinical.hint("shuffle_hash"), "subject_id").drop(
        "subject_id"
    )
    values = clinical_runs.mapInArrow(_medians_by_entity, _VALUE_LISTS_SCHEMA)
    if heavy is not None:
        medians = lower_medians(
            materialize(heavy), SERIES_KEYS, ["subject_id"], "abundance"
        ).join(clinical, "subject_id")
        medians = medians.select(
            *ENTITY_KEY, F.col("abundance").alias("value"), *CLINICAL_MEASURES
        )
        values = values.unionByName(collect_lists_per_batch(medians, ENTITY_KEY))
    values = materialize(values.withColumn("count", F.size("value")))
    sizes = materialize(
        values.groupBy(*ENTITY_KEY)
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_pairs)
    )
    max_values = _ARRAY_ITEMS_PER_ROW * settings.get_rows_per_partition(
        values.sparkSession
    )
    grouping = Grouping.weigh(sizes, ENTITY_KEY, F.col("count"), max_values)
    n_values = sizes.agg(F.sum("count")).first()[0] or 0
    values = lookup(values.drop("count"), sizes, ENTITY_KEY, "left_semi")
    if grouping.heavy is None:
        return _rank_correlation_in_memory(values, n_values, min_pairs)
    light_values, heavy_values = grouping.split(values)
    heavy_correlations = _rank_correlation_distributed(
        explode_lists(heavy_values, _VALUE_AND_MEASURE_COLUMNS), min_pairs
    )
    return _rank_correlation_in_memory(light_values, n_values, min_pairs).unionByName(
        heavy_correlations
    )


def _medians_by_entity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert runs grouped by layer and subject to per-entity lists of subject lower medians and clinical measures."""
    for batch in batches:
        for layer in pc.unique(batch["layer"]):
            runs = batch.filter(pc.is_in(batch["layer"], pa.repeat(layer, 1)))
            entity_ids = (
                runs["entity_id"].flatten().dictionary_encode(null_encoding="encode")
            )
            abundance = runs["abundance"].flatten().to_numpy()
            subject_idx = np.repeat(
                np.arange(len(runs)), runs["abundance"].value_lengths()
            )
            series_ids = (
                entity_ids.indices.to_numpy().astype(np.int64) * len(runs) + subject_idx
            )
            value_order = np.argsort(abundance)
            order = value_order[np.argsort(series_ids[value_order], kind="stable")]
            starts = np.flatnonzero(np.diff(series_ids[order], prepend=-1))
            median_idx = order[starts + (np.diff(starts, append=len(order)) - 1) // 2]
            offsets = np.append(
                0, np.cumsum(np.bincount(series_ids[median_idx] // len(runs)))
            ).astype(np.int32)
            flat_columns = [
                pa.array(abundance[median_idx]),
                *(
                    runs[name].take(subject_idx[median_idx])
                    for name in CLINICAL_MEASURES
                ),
            ]
            list_columns = [
                pa.ListArray.from_arrays(offsets, column.cast(pa.float64()))
                for column in flat_columns
            ]
            yield pa.record_batch(
                [
                    pa.repeat(layer, len(entity_ids.dictionary)),
                    entity_ids.dictionary,
                    *list_columns,
                ],
                [*ENTITY_KEY, *_VALUE_AND_MEASURE_COLUMNS],
            )


def _rank_correlation_in_memory(
    values: DataFrame, n_values: int, min_pairs: int
) -> DataFrame:
    def correlate(group: pa.Table) -> pa.Table:
        value, *measures = (
            pc.list_flatten(group[name]).to_numpy()
            for name in _VALUE_AND_MEASURE_COLUMNS
        )
        finite_masks = [np.isfinite(measure) for measure in measures]
        rho = [
            _spearman(value[mask], measure[mask])
            for measure, mask in zip(measures, finite_masks)
        ]
        key_columns = {
            name: group[name].take([0] * len(CLINICAL_MEASURES)) for name in ENTITY_KEY
        }
        result_columns = {
            "measure": CLINICAL_MEASURES,
            "n_subjects": np.sum(finite_masks, axis=1),
            "rho": pa.array(rho, pa.float64()),
        }
        return pa.table(key_columns | result_columns)

    return (
        repartition_by_size(values, ENTITY_KEY, n_values)
        .groupBy(*order_keys_for_sort(ENTITY_KEY))
        .applyInArrow(
            correlate,
            "layer string, entity_id string, measure string, n_subjects bigint, rho double",
        )
        .where(F.col("n_subjects") >= max(min_pairs, 1))
    )


def _spearman(x: np.ndarray, y: np.ndarray) -> float | None:
    def compute_centered_ranks(values: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
        return (np.cumsum(counts) - (counts + len(values)) / 2)[inverse]

    x = compute_centered_ranks(x)
    y = compute_centered_ranks(y)
    denominator = np.sqrt((x * x).sum() * (y * y).sum())
    return (x * y).sum() / denominator if denominator else None


def _rank_correlation_distributed(values: DataFrame, min_pairs: int) -> DataFrame:
    pairs = values.select(*ENTITY_KEY, "value", finite_measures()).where(
        F.col("clinical_value").isNotNull()
    )
    keys = [*ENTITY_KEY, "measure"]
    return (
        with_mean_ranks(
            pairs,
            Grouping.measure(pairs, keys),
            rank_x="value",
            rank_y="clinical_value",
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_subjects"),
            _correlation("rank_x", "rank_y").alias("rho"),
        )
        .where(F.col("n_subjects") >= min_pairs)
    )


def adjusted_sspg_association(
    levels: DataFrame, samples: DataFrame, subjects: DataFrame, min_subjects: int = 10
) -> DataFrame:
    """Estimate each entity's least-squares slope on SSPG, adjusted for age, BMI and sex."""
    predictors = ["sspg_level", "age", "bmi", "female"]
    complete_cases = (
        subjects.withColumn("female", indicator("sex", "F", "M"))
        .where(
            is_finite("sspg_level")
            & is_finite("age")
            & is_finite("bmi")
            & F.isnotnull("female")
        )
        .select("subject_id", *predictors)
    )
    fitted = (
        subject_values(levels, samples, complete_cases)
        .groupBy(*ENTITY_KEY)
        .agg(
            F.count("*").alias("n_subjects"),
            F.stddev_samp("value").alias("sd"),
            scatter_matrix([*predictors, "value"]).alias("scatter"),
        )
        .where(F.col("n_subjects") >= min_subjects)
        .withColumn("fit", least_squares("scatter"))
    )
    is_estimable = (F.col("fit.rank") == len(predictors)) & (F.col("sd") >= MIN_SD)
    residual_variance = F.try_divide(
        "fit.residual_squares", F.col("n_subjects") - len(predictors) - 1
    )
    slope = F.when(is_estimable, F.col("fit.coefficients")[0])
    std_error = F.when(
        is_estimable, F.sqrt(residual_variance * F.col("fit.variance_factors")[0])
    )
    return fitted.select(
        *ENTITY_KEY,
        "n_subjects",
        slope.alias("slope"),
        std_error.alias("std_error"),
        safe_divide(slope, std_error).alias("t_value"),
    )


def transcript_protein_concordance(levels: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Correlate protein and transcript levels across samples, matching on ``entity_id``."""
    layers = ["transcriptome", "proteome"]
    pairs = (
        levels.where(F.col("layer").isin(layers))
        .groupBy("sample_id", "entity_id")
        .agg(
            *(
                F.max(F.when(F.col("layer") == layer, F.col("level"))).alias(layer)
                for layer in layers
            )
        )
        .dropna()
    )
    both_vary = F.least(*map(F.stddev_samp, layers)) >= MIN_SD
    return (
        pairs.groupBy("entity_id")
        .agg(
            F.count("*").alias("n_samples"),
            F.when(both_vary, _correlation(*layers)).alias("correlation"),
            F.when(both_vary, F.regr_slope("proteome", "transcriptome")).alias("slope"),
        )
        .where(F.col("n_samples") >= min_pairs)
    )


def _correlation(x: str, y: str) -> Column:
    """Build a Pearson correlation aggregate that returns null for a constant column, where ``corr`` would fail."""
    return F.try_divide(scatter(x, y), F.sqrt(scatter(x, x) * scatter(y, y)))
