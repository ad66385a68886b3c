"""Tests that models recover known effects in simulated studies without finding spurious ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from assaylake.analysis.batches import empirical_bayes_correction
from assaylake.analysis.cohort import scatter_sample
from assaylake.analysis.levels import compute_levels
from assaylake.learning import prediction
from assaylake.schema import MEASUREMENTS, SAMPLES, SUBJECTS, VISIT_DATES
from assaylake.sources.tables import Tables
from assaylake.workspace import materialize
from tests.brute_force import area_under_roc
from tests.comparison import assert_same_rows
from tests.made_up import make_delivery, make_sample_rows, make_table_df


@pytest.fixture
def generator() -> np.random.Generator:
    return np.random.default_rng(2)


def abundance(level):
    return 2.0**level - 1


def make_subjects(spark, statuses, ages=None):
    ages = [50.0] * len(statuses) if ages is None else ages
    rows = [
        (f"S{n}", None, "F", age, None, None, status)
        for n, (status, age) in enumerate(zip(statuses, ages))
    ]
    return make_table_df(spark, SUBJECTS, rows)


def make_study(spark, rows: list[tuple]):
    """Build the levels and samples DataFrames from (layer, sample_id, entity_id, level) tuples."""
    levels_df = materialize(
        make_table_df(spark, MEASUREMENTS, rows).withColumnRenamed("abundance", "level")
    )
    return levels_df, make_table_df(
        spark, SAMPLES, make_sample_rows({row[1] for row in rows})
    )


def test_batch_correction_removes_shift_and_scale_but_preserves_confounded_status_effect(
    spark, generator
):
    n_entities = 30
    shifts = [2.0, -1.0, 0.0]
    scales = [2.0, 0.5, 1.0]
    resistant_fractions = [0.8, 0.2, 0.5]
    resistant = np.concatenate(
        [np.arange(40) < 40 * fraction for fraction in resistant_fractions]
    )
    ages = generator.uniform(30, 70, len(resistant))
    true_levels = 12 + 1.5 * resistant + 0.02 * (ages - 50)
    header = "\t".join(["id", *(f"P{n}" for n in range(n_entities)), "constant"])
    files = [(9, "proteome", ["id\tP0", "UNKNOWN-1\t3"], 1)]
    for file_id in (10, 11):
        files.append(
            (
                file_id,
                "proteome",
                ["id\trare", *(f"S{file_id * n}-1\t{n * n}" for n in range(4))],
                1,
            )
        )
    for batch, (shift, scale) in enumerate(zip(shifts, scales)):
        offsets = generator.normal(shift, 0.3, n_entities)
        lines = [header]
        for i in range(40 * batch, 40 * batch + 40):
            levels = (
                true_levels[i] + offsets + generator.normal(0, 0.4 * scale, n_entities)
            )
            lines.append("\t".join([f"S{i}-1", *map(str, abundance(levels)), "7"]))
        files.append((batch, "proteome", lines, 1))
    subjects_df = make_subjects(spark, np.where(resistant, "IR", "IS").tolist(), ages)
    cells = empirical_bayes_correction(
        make_delivery(spark, files).matrix_lines, subjects_df
    ).toPandas()

    is_skipped = (cells.entity_id == "constant") | (cells.file_id >= 9)
    assert (cells.batch_shift.isna() == is_skipped).all() and (
        cells.corrected == cells.level
    )[is_skipped].all()
    cells = cells[~is_skipped]
    subject_idx = cells.sample_id.str[1:-2].astype(int)
    residuals = (cells.corrected - true_levels[subject_idx]).groupby(cells.file_id)
    assert (
        np.ptp(residuals.mean()) < 0.1
        and residuals.std().max() / residuals.std().min() < 1.15
    )
    assert cells.corrected[resistant[subject_idx]].mean() - cells.corrected[
        ~resistant[subject_idx]
    ].mean() == pytest.approx(
        true_levels[resistant].mean() - true_levels[~resistant].mean(), abs=0.1
    )


@pytest.mark.parametrize(
    "outcome", prediction.OUTCOMES.values(), ids=prediction.OUTCOMES
)
def test_cv_has_no_label_leakage_and_saved_model_reproduces_predictions(
    spark, awkward_tables, tmp_path, outcome
):
    study = Tables(spark, awkward_tables).study

    def train(subjects_df, name: str):
        return prediction.train(
            outcome,
            compute_levels(study.measurements),
            study.samples,
            subjects_df,
            str(tmp_path / name),
        )

    baseline_df = train(study.subjects, "first")
    in_fold = F.col("subject_id").isin(
        [row.subject_id for row in baseline_df.where("fold = 1").collect()]
    )
    perturbed_labels = {
        "sspg_level": F.col("sspg_level") + F.when(in_fold, 500).otherwise(0),
        "insulin_status": F.when(
            in_fold, F.translate("insulin_status", "RS", "SR")
        ).otherwise(F.col("insulin_status")),
    }
    perturbed_df = train(study.subjects.withColumns(perturbed_labels), "second")
    assert_same_rows(
        baseline_df.where("fold = 1").drop("label"),
        perturbed_df.where("fold = 1").drop("label"),
    )

    unlabelled_df = baseline_df.where("fold IS NULL").select("subject_id", "predicted")
    scored_df = prediction.score(
        str(tmp_path / "first"), compute_levels(study.measurements), study.samples
    )
    assert not unlabelled_df.isEmpty()
    assert_same_rows(
        scored_df.join(unlabelled_df, "subject_id", "left_semi").drop("n_entities"),
        unlabelled_df,
    )


@pytest.mark.parametrize(
    "outcome", prediction.OUTCOMES.values(), ids=prediction.OUTCOMES
)
def test_scores_ignore_drift_in_entity_constant_during_training(
    spark, awkward_tables, tmp_path, outcome
):
    study = Tables(spark, awkward_tables).study
    levels_df = materialize(compute_levels(study.measurements))
    prediction.train(outcome, levels_df, study.samples, study.subjects, str(tmp_path))
    drifted_df = levels_df.withColumn(
        "level", F.col("level") + (F.col("entity_id") == "CONSTANT").cast("double")
    )
    assert_same_rows(
        *(
            prediction.score(str(tmp_path), df, study.samples)
            for df in (drifted_df, levels_df)
        )
    )


def test_cv_metrics_are_saved_with_model(spark, awkward_tables, tmp_path):
    study = Tables(spark, awkward_tables).study
    model_path = str(tmp_path)
    predictions_df = prediction.train(
        prediction.INSULIN_RESISTANCE,
        compute_levels(study.measurements),
        study.samples,
        study.subjects,
        model_path,
    )
    held_out = predictions_df.dropna().toPandas()
    metrics = dict(prediction.read_cv_metrics(spark, model_path).collect())
    assert metrics["n_subjects"] == len(held_out)
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(held_out.label, held_out.predicted)
    )


def test_scatter_sample_is_uniform_and_depends_on_seed_not_row_order(spark):
    rows = [
        (f"S{i}", None, "F", 5.0 * (i // 10), 20.0, None, None) for i in range(4000)
    ]

    def collect_sample(rows: list[tuple], seed: int) -> list[tuple]:
        sample_df = scatter_sample(make_table_df(spark, SUBJECTS, rows), seed=seed)
        return sorted(sample_df.select("subject_id", "point_no").collect())

    baseline = collect_sample(rows, seed=0)
    assert np.bincount(
        [int(subject_id[-1]) for subject_id, _ in baseline]
    ) == pytest.approx([200] * 10, abs=35)
    assert (
        collect_sample(rows[::-1], seed=0) == baseline != collect_sample(rows, seed=1)
    )
