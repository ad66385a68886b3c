"""Batch effect correction for delivered matrices, treating each file as one batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.analysis.levels import filter_valid_measurements
from assaylake.functions.numbers import MIN_SD, EPSILON, finite, indicator, log_level
from assaylake.functions.text import first_field, split_sample_id, strip_matrix_line
from assaylake.ingest.matrices import parse_matrix_lines, extract_measurements
from assaylake.operators.regression import least_squares, scatter_matrix
from assaylake.operators.regroup import regroup
from assaylake.operators.reshape import union_all
from assaylake.operators.skew import lookup, with_group_aggregates
from assaylake.schema import ENTITY_KEY
from assaylake.workspace import materialize

_BATCH_KEYS = ["layer", "file_id"]
_BATCH_ENTITY_KEYS = [*_BATCH_KEYS, "entity_id"]
_BATCH_CELL_KEYS = [*_BATCH_KEYS, "sample_id", "entity_id"]

_COVARIATES = ["resistant", "years", "female"]
_VARIABLES = [*_COVARIATES, "level"]
_POSTERIOR_TOLERANCE = 1e-10

# F.aggregate cannot exit early, so a converged posterior skips the remaining iterations in blocks of this size.
_STRIDE = 16


def batch_levels(matrix_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute one ``level`` per layer, file, sample and entity, retaining the per-sample columns in ``keep``."""
    return union_all(
        part for part in _levels_by_file(matrix_lines, keep) if part is not None
    )


def center_batches(matrix_lines: DataFrame, min_batch_size: int = 3) -> DataFrame:
    """Shift levels so that each entity's batch mean matches its mean across all batches.

    A batch with fewer than ``min_batch_size`` levels for an entity has an unreliable mean and is not shifted.
    """
    light, heavy = _levels_by_file(matrix_lines)
    batch_stats = {"n_batch": F.count("*"), "mean": F.avg("level")}
    batch_window = Window.partitionBy("file_id", "entity_id", "layer")
    levels = light.withColumns(
        {name: stat.over(batch_window) for name, stat in batch_stats.items()}
    )
    if heavy is not None:
        aggregates = (stat.alias(name) for name, stat in batch_stats.items())
        levels = levels.unionByName(
            with_group_aggregates(materialize(heavy), _BATCH_ENTITY_KEYS, *aggregates)
        )
    levels = with_group_aggregates(
        materialize(levels), ENTITY_KEY, F.avg("level").alias("overall")
    )
    shift = F.when(
        F.col("n_batch") >= min_batch_size, F.col("overall") - F.col("mean")
    ).otherwise(0.0)
    return levels.select(
        *_BATCH_CELL_KEYS,
        "level",
        "n_batch",
        (F.col("level") + shift).alias("corrected"),
    )


def empirical_bayes_correction(
    matrix_lines: DataFrame,
    subjects: DataFrame,
    min_residual_dof: int = 10,
    max_steps: int = 200,
) -> DataFrame:
    """Remove each batch's shift and scale while preserving the effects of insulin status, age and sex.

    Implements parametric ComBat (Johnson, Li and Rabinovic, 2007). Clinical effects are estimated
    per entity within batches, so a batch of mostly insulin-resistant subjects retains its
    biological difference. Each batch's shift and scale are then shrunk towards their means across
    all entities in the batch, which stabilises the estimates for small batches.

    Returns each ``level`` with its ``batch_shift`` (in level units), ``batch_scale`` and ``corrected``
    value. Shift and scale are null and the level is unchanged when there is insufficient data: a single
    level in the batch, a single batch, a constant entity, or fewer than ``min_residual_dof`` residual
    degrees of freedom, where the clinical effects would overfit. A missing status, age or sex (e.g. for
    the pooled control) is imputed with the cohort mean. A posterior that has not converged after
    ``max_steps`` iterations falls back to bisection, and the job fails if that also exceeds ``max_steps``.
    """
    cells = materialize(
        batch_levels(_with_covariates(matrix_lines, subjects), keep=_COVARIATES)
    )
    batch_stats = materialize(
        cells.groupBy(*_BATCH_ENTITY_KEYS)
        .agg(
            F.count("*").alias("n_batch"),
            *(F.avg(name).alias(f"mean_{name}") for name in _VARIABLES),
            scatter_matrix(_VARIABLES).alias("scatter"),
        )
        .where(F.col("n_batch") > 1)
    )
    raw_effects = materialize(
        _estimate_batch_effects(
            batch_stats, materialize(_fit_entity_models(batch_stats, min_residual_dof))
        )
    )
    expected = F.col("intercept") + _clinical_effect("")
    corrected = expected + (F.col("level") - expected - F.col("batch_shift")) / F.col(
        "batch_scale"
    )
    return lookup(
        cells,
        materialize(_shrink_batch_effects(raw_effects, max_steps)),
        _BATCH_ENTITY_KEYS,
        "left",
    ).select(
        *_BATCH_CELL_KEYS,
        "level",
        "batch_shift",
        "batch_scale",
        F.coalesce(corrected, "level").alias("corrected"),
    )


def _levels_by_file(
    matrix_lines: DataFrame, keep: Sequence[str] = ()
) -> list[DataFrame | None]:
    """Return levels in two parts: files that fit in one task (partitioned by file) and any larger files."""
    cells = materialize(
        filter_valid_measurements(
            extract_measurements(
                parse_matrix_lines(matrix_lines), keep=["file_id", *keep]
            )
        )
    )
    level = log_level(F.avg("abundance")).alias("level")
    parts = regroup(cells, ["file_id"], ["entity_id", "abundance"])
    return [
        None if part is None else part.groupBy(*_BATCH_CELL_KEYS, *keep).agg(level)
        for part in parts
    ]


def _weighted_mean(column: str) -> Column:
    return F.sum(F.col("n_batch") * F.col(column)) / F.sum("n_batch")


def _clinical_effect(prefix: str) -> Column:
    return sum(
        F.col("coefficients")[index] * F.col(prefix + name)
        for index, name in enumerate(_COVARIATES)
    )


def _with_covariates(matrix_lines: DataFrame, subjects: DataFrame) -> DataFrame:
    """Join covariates to lines rather than cells, since a cohort too large to broadcast forces a shuffle."""
    with_sample_id = matrix_lines.withColumn(
        "sample_id", first_field(strip_matrix_line("line"))
    )
    with_subject_id = with_sample_id.withColumns(split_sample_id("sample_id")).fillna(
        "", "subject_id"
    )
    enriched = lookup(
        with_subject_id, _centred_covariates(subjects), ["subject_id"], "left"
    )
    return materialize(
        enriched.fillna(0.0, _COVARIATES).select(*matrix_lines.columns, *_COVARIATES)
    )


def _centred_covariates(subjects: DataFrame) -> DataFrame:
    covariates = [
        indicator("insulin_status", "IR", "IS"),
        finite("age"),
        indicator("sex", "F", "M"),
    ]
    encoded = materialize(
        subjects.select("subject_id", *covariates).toDF("subject_id", *_COVARIATES)
    )
    means = encoded.agg(*map(F.avg, _COVARIATES)).first()
    return encoded.withColumns(
        {name: F.col(name) - (mean or 0.0) for name, mean in zip(_COVARIATES, means)}
    )


def _fit_entity_models(batch_stats: DataFrame, min_residual_dof: int) -> DataFrame:
    """Fit each entity's within-batch clinical ``coefficients``, ``intercept`` and residual ``sd``."""
    pooled_scatter = F.array(
        *(F.sum(F.col("scatter")[index]) for index in range(len(_VARIABLES) ** 2))
    )
    fitted = (
        batch_stats.groupBy(*ENTITY_KEY)
        .agg(
            F.count("*").alias("n_batches"),
            F.sum(F.col("n_batch") - 1).alias("within_degrees"),
            *(
                _weighted_mean(f"mean_{name}").alias(f"overall_{name}")
                for name in _VARIABLES
            ),
            pooled_scatter.alias("pooled"),
        )
        .where((F.col("n_batches") > 1) & (F.col("within_degrees") >= min_residual_dof))
        .withColumn("fit", least_squares("pooled"))
        .select("*", "fit.*")
    )
    residual_dof = F.col("within_degrees") - F.col("rank")
    sd = F.when(
        residual_dof >= min_residual_dof,
        F.sqrt(F.try_divide("residual_squares", residual_dof)),
    )
    intercept = F.col("overall_level") - _clinical_effect("overall_")
    return fitted.select(
        *ENTITY_KEY, "coefficients", intercept.alias("intercept"), sd.alias("sd")
    )


def _estimate_batch_effects(batch_stats: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the mean and variance of each batch's residuals, standardised by the entity's residual ``sd``."""
    weights = [*(f"-coefficients[{index}]" for index in range(len(_COVARIATES))), "1"]
    terms = [
        f"{left} * {right} * scatter[{row * len(weights) + column}]"
        for row, left in enumerate(weights)
        for column, right in enumerate(weights)
    ]
    residual_sum_squares = F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))
    sd = F.col("sd")
    return lookup(batch_stats, models.where(sd >= MIN_SD), ENTITY_KEY).select(
        *_BATCH_ENTITY_KEYS,
        "n_batch",
        "coefficients",
        "intercept",
        "sd",
        (
            (F.col("mean_level") - F.col("intercept") - _clinical_effect("mean_")) / sd
        ).alias("shift"),
        (residual_sum_squares / (F.col("n_batch") - 1) / (sd * sd)).alias("variance"),
    )


def _shrink_batch_effects(raw: DataFrame, max_steps: int) -> DataFrame:
    """Compute posterior means under a normal prior on shifts and an inverse gamma prior on variances.

    Prior moments are estimated from all entities in the batch. The formulas are rearranged so
    that they also hold for a prior with zero variance.
    """
    with_priors = with_group_aggregates(
        raw,
        _BATCH_KEYS,
        *(F.avg(name).alias(f"{name}_mean") for name in ("shift", "variance")),
        *(
            F.coalesce(F.var_samp(name), F.lit(0.0)).alias(f"{name}_spread")
            for name in ("shift", "variance")
        ),
    )
    n = F.col("n_batch")
    prior_mean = F.col("variance_mean")
    prior_var = F.col("variance_spread")

    def estimate_shift(variance: Column) -> Column:
        data_weight = n * F.col("shift_spread")
        return (data_weight * F.col("shift") + variance * F.col("shift_mean")) / (
            data_weight + variance
        )

    def update_variance(variance: Column) -> Column:
        sum_squares = (n - 1) * F.col("variance") + n * (
            F.col("shift") - estimate_shift(variance)
        ) ** 2
        return (
            prior_mean * (prior_var + prior_mean * prior_mean)
            + prior_var * sum_squares / 2
        ) / (prior_var * (n / 2 + 1) + prior_mean * prior_mean)

    def run_step(estimates: Column, _: Column) -> Column:
        return F.when(_has_converged(estimates), estimates).otherwise(
            F.array(estimates[1], update_variance(estimates[1]))
        )

    def run_block(estimates: Column, first_step: Column) -> Column:
        steps = F.sequence(
            first_step, F.least(first_step + (_STRIDE - 1), F.lit(max_steps))
        )
        return F.when(_has_converged(estimates), estimates).otherwise(
            F.aggregate(steps, estimates, run_step)
        )

    block_starts = F.sequence(F.lit(1), F.lit(max_steps), F.lit(_STRIDE))
    denominator = prior_var * (n / 2 + 1) + prior_mean * prior_mean
    min_variance = (
        prior_mean * (prior_var + prior_mean * prior_mean)
        + prior_var * (n - 1) * F.col("variance") / 2
    ) / denominator
    variance_span = (
        prior_var * n * (F.col("shift") - F.col("shift_mean")) ** 2 / 2 / denominator
    )

    def finalize(estimates: Column) -> Column:
        fixed_point = _fixed_point_by_bisection(
            prior_mean,
            min_variance,
            variance_span,
            n * F.col("shift_spread"),
            max_steps,
        )
        return F.when(_has_converged(estimates), estimates[1]).otherwise(fixed_point)

    posterior_variance = F.aggregate(
        block_starts, F.array(F.lit(0.0), prior_mean), run_block, finalize
    )
    posterior = with_priors.withColumn(
        "posterior", F.when(prior_mean >= EPSILON, posterior_variance).otherwise(1.0)
    )
    return posterior.select(
        *_BATCH_ENTITY_KEYS,
        "coefficients",
        "intercept",
        (estimate_shift(F.col("posterior")) * F.col("sd")).alias("batch_shift"),
        F.sqrt("posterior").alias("batch_scale"),
    )


def _has_converged(pair: Column) -> Column:
    return F.abs(pair[1] - pair[0]) <= _POSTERIOR_TOLERANCE * pair[1]


def _fixed_point_by_bisection(
    start: Column, least: Column, span: Column, data_weight: Column, max_steps: int
) -> Column:
    """Find the fixed point reached by iterating ``v = least + span * (v / (data_weight + v)) ** 2`` from ``start``.

    The fixed points are the roots of a cubic, and iteration is slow when two roots nearly coincide. It converges
    to the root left of the local maximum or the root right of the local minimum, so each can be bracketed separately.
    """

    def cubic(v: Column) -> Column:
        return (v - least) * (data_weight + v) ** 2 - span * v * v

    def select_bracket(turning_points: Column) -> Column:
        local_max = turning_points[0]
        local_min = turning_points[1]
        tends_to_lower_root = (
            (cubic(local_min) > 0)
            | (start <= local_max)
            | ((start < local_min) & (cubic(start) > 0))
        )
        upper_bracket = F.array(F.greatest(least, local_min), least + span)
        return F.when(
            (cubic(local_max) >= 0) & tends_to_lower_root, F.array(least, local_max)
        ).otherwise(upper_bracket)

    def bisect(bracket: Column, _: Column) -> Column:
        midpoint = F.sqrt(bracket[0] * bracket[1])
        return F.when(cubic(midpoint) < 0, F.array(midpoint, bracket[1])).otherwise(
            F.array(bracket[0], midpoint)
        )

    def get_root_or_raise(bracket: Column) -> Column:
        convergence_error = F.raise_error(
            f"a batch's posterior needs more than {max_steps} steps"
        )
        return F.when(_has_converged(bracket), bracket[1]).otherwise(convergence_error)

    inflection = (least + span - 2 * data_weight) / 3
    offset = F.sqrt(
        F.greatest(
            inflection**2 - data_weight * (data_weight - 2 * least) / 3, F.lit(0.0)
        )
    )
    # Bind the turning points to a lambda argument so they appear in the query plan once rather than at each use.
    initial_bracket = F.transform(
        F.array(F.array(inflection - offset, inflection + offset)), select_bracket
    )[0]
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(max_steps)),
        initial_bracket,
        bisect,
        get_root_or_raise,
    )
