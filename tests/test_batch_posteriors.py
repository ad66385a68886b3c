"""Check the shrunken batch effects against naive fixed-point iteration of their two update equations."""

from __future__ import annotations

import numpy as np
import pytest

from assaylake.analysis import batches
from assaylake.analysis.batches import _shrink_batch_effects
from assaylake.plans.analyses import empirical_bayes_batch_correction
from tests.made_up import make_df


@pytest.mark.parametrize("outlier", [2.095, 2.096])
def test_slowly_converging_posterior_matches_fixed_point_iteration(spark, outlier):
    n = 4
    shifts = np.array([outlier] + [0.0] * 29)
    variances = np.array([0.01] * 29 + [3.0])
    prior_mean = variances.mean()
    prior_var = variances.var(ddof=1)
    data_weight = n * shifts.var(ddof=1)
    variance_history = [np.full(30, prior_mean)]
    for _ in range(20_000):
        shrunken_shifts = (
            data_weight * shifts + variance_history[-1] * shifts.mean()
        ) / (data_weight + variance_history[-1])
        sum_squares = (n - 1) * variances + n * (shifts - shrunken_shifts) ** 2
        variance_history.append(
            (prior_mean * (prior_var + prior_mean**2) + prior_var * sum_squares / 2)
            / (prior_var * (n / 2 + 1) + prior_mean**2)
        )
    assert abs(variance_history[200][0] / variance_history[-1][0] - 1) > 1e-6

    raw_df = make_df(
        spark,
        entity_id=[f"P{i:02}" for i in range(30)],
        shift=shifts,
        variance=variances,
    )
    batch_exprs = ["'proteome' AS layer", "1 AS file_id", f"{n} AS n_batch"]
    raw_df = raw_df.selectExpr(
        "*", *batch_exprs, "array(0D) AS coefficients", "0D AS intercept", "1D AS sd"
    )
    result_pdf = (
        _shrink_batch_effects(raw_df, max_steps=200).toPandas().sort_values("entity_id")
    )
    np.testing.assert_allclose(
        result_pdf.batch_scale**2, variance_history[-1], rtol=1e-8
    )
    np.testing.assert_allclose(result_pdf.batch_shift, shrunken_shifts, rtol=1e-8)


def test_joins_subjects_before_exploding_lines_into_cells(
    spark, awkward_tables, monkeypatch
):
    columns_by_join_keys = {}
    original_lookup = batches.lookup

    def lookup_spy(df, lookup_df, join_keys, *args):
        columns_by_join_keys[tuple(join_keys)] = df.columns
        return original_lookup(df, lookup_df, join_keys, *args)

    monkeypatch.setattr(batches, "lookup", lookup_spy)
    assert not empirical_bayes_batch_correction(spark, awkward_tables).isEmpty()
    assert (
        "line" in columns_by_join_keys["subject_id",]
        and "entity_id" not in columns_by_join_keys["subject_id",]
    )
