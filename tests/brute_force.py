"""Single-node reference checks for jobs whose results cannot be expressed in SQL.

Each check takes a job's result and its input tables, and either recomputes the result or verifies
the job's guarantees.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from assaylake.plans import sql
from assaylake.schema import LAYERS
from tests.comparison import assert_same_rows, run_sql

ENTITY_KEY = ["layer", "entity_id"]


class Inputs:
    """Input tables loaded from a Parquet directory as pandas DataFrames."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.subjects, self.samples, self.measurements, self.annotations = (
            pd.read_parquet(f"{folder}/{name}.parquet")
            for name in ("subjects", "samples", "measurements", "annotations")
        )

    def specified(self, job_name: str) -> pd.DataFrame:
        return run_sql(sql.load_statement(job_name), self.folder).to_pandas()

    @cached_property
    def finite(self) -> pd.DataFrame:
        return self.measurements[np.isfinite(self.measurements.abundance)]

    @cached_property
    def levels(self) -> pd.DataFrame:
        amounts = (
            self.finite.query("abundance >= 0")
            .groupby(["sample_id", *ENTITY_KEY])
            .abundance.mean()
        )
        levels = np.log2(1 + amounts).rename("level").reset_index()
        n_layer_samples = levels.groupby("layer").sample_id.transform("nunique")
        return levels.assign(
            common=2 * levels.groupby(ENTITY_KEY)["level"].transform("size")
            >= n_layer_samples
        )

    @cached_property
    def subject_values(self) -> pd.DataFrame:
        values = (
            self.levels.merge(self.samples)
            .groupby([*ENTITY_KEY, "common", "subject_id"])["level"]
            .mean()
        )
        return values.rename("value").reset_index().merge(self.subjects)

    @cached_property
    def points(self) -> pd.DataFrame:
        return self.subjects[
            np.isfinite(self.subjects.age) & np.isfinite(self.subjects.bmi)
        ]

    def matrix(self, layer: str) -> pd.DataFrame:
        """Return the layer's sample-by-entity level matrix for common entities, with NaN for missing values."""
        levels = self.levels[self.levels.layer == layer]
        wide = levels[levels.common].pivot(
            index="sample_id", columns="entity_id", values="level"
        )
        return wide.reindex(sorted(set(levels.sample_id)))

    def profiles(self, layer: str) -> pd.DataFrame:
        matrix = self.matrix(layer)
        return (matrix - matrix.mean()).fillna(0)

    def status_groups(self, only_common: bool = False):
        values = (
            self.subject_values[self.subject_values.common]
            if only_common
            else self.subject_values
        )
        for key, group in values.groupby(ENTITY_KEY):
            resistant, sensitive = (
                group.value[group.insulin_status == status].to_numpy()
                for status in ("IR", "IS")
            )
            if min(len(resistant), len(sensitive)) >= 3:
                yield key, resistant, sensitive


def t_tail_by_quadrature(t: float, dof: float) -> float:
    """Return the two-sided Student's t p-value. With ``t = sqrt(dof) cot(x)`` the integrand is ``sin(x) ** (dof - 1)``."""
    steps = np.linspace(-3.5, 3.5, 6001)
    nodes = 1 / (1 + np.exp(-math.pi * np.sinh(steps)))
    weights = np.cosh(steps) / np.cosh(math.pi / 2 * np.sinh(steps)) ** 2

    def integrate(upper: float) -> float:
        return upper * weights @ np.sin(upper * nodes) ** (dof - 1)

    return integrate(math.atan2(math.sqrt(dof), abs(t))) / integrate(math.pi / 2)


def benjamini_hochberg(p_values: pd.Series) -> pd.Series:
    sorted_p = np.sort(p_values.dropna().to_numpy(float))
    scaled_p = sorted_p * len(sorted_p) / np.arange(1, len(sorted_p) + 1)
    return p_values.map(lambda p: scaled_p[sorted_p >= p].min(), na_action="ignore")


def components(edges) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        unvisited -= component
        result.append(component)
    return result


def pagerank(edges: list[tuple], damping: float = 0.85) -> dict:
    node_index = {
        node: index
        for index, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for a, b in edges:
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = 1
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damping * adjacency / adjacency.sum(axis=0),
        np.ones(len(node_index)),
    )
    return dict(zip(node_index, scores / scores.sum()))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    pairwise_signs = np.sign(
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (pairwise_signs.mean() + 1) / 2


def _run_welch_tests(inputs: Inputs) -> pd.DataFrame:
    rows = []
    for key, a, b in inputs.status_groups():
        se_sq_a = a.var(ddof=1) / len(a)
        se_sq_b = b.var(ddof=1) / len(b)
        t = p = None
        if math.sqrt(se_sq_a + se_sq_b) >= 1e-9:
            t = (a.mean() - b.mean()) / math.sqrt(se_sq_a + se_sq_b)
            dof = (se_sq_a + se_sq_b) ** 2 / (
                se_sq_a**2 / (len(a) - 1) + se_sq_b**2 / (len(b) - 1)
            )
            p = t_tail_by_quadrature(t, dof)
        rows.append((*key, len(a), len(b), a.mean() - b.mean(), t, p))
    return pd.DataFrame(
        rows,
        columns=[*ENTITY_KEY, "n_ir", "n_is", "log2_fold_change", "t_value", "p_value"],
    )


def check_differential_abundance(result: pa.Table, inputs: Inputs) -> None:
    tests = _run_welch_tests(inputs)
    assert_same_rows(
        result,
        tests.assign(
            q_value=tests.groupby("layer").p_value.transform(benjamini_hochberg)
        ),
    )


def check_pathway_enrichment(result: pa.Table, inputs: Inputs) -> None:
    tests = (
        _run_welch_tests(inputs).query("layer == 'metabolome'").dropna(subset="p_value")
    )
    members = inputs.annotations[
        (inputs.annotations.pathway != "")
        & inputs.annotations.peak_id.isin(tests.entity_id)
    ]
    universe = set(members.peak_id)
    hits = universe & set(tests.entity_id[tests.p_value < 0.05])
    rows = []
    for pathway, peaks in members.groupby("pathway").peak_id.agg(set).items():
        n, k = len(peaks), len(peaks & hits)
        tail_count = sum(
            math.comb(len(hits), i) * math.comb(len(universe - hits), n - i)
            for i in range(k, n + 1)
        )
        if n >= 3:
            rows.append(
                (
                    pathway,
                    n,
                    k,
                    n * len(hits) / len(universe),
                    tail_count / math.comb(len(universe), n),
                )
            )
    expected = pd.DataFrame(
        rows, columns=["pathway", "n_peaks", "n_hits", "expected_hits", "p_value"]
    )
    assert_same_rows(
        result, expected.assign(q_value=benjamini_hochberg(expected.p_value))
    )


def check_adjusted_sspg_association(result: pa.Table, inputs: Inputs) -> None:
    values = inputs.subject_values
    predictors = ["sspg_level", "age", "bmi"]
    rows = []
    for key, group in values[
        np.isfinite(values[predictors]).all(axis=1) & values.sex.isin(["F", "M"])
    ].groupby(ENTITY_KEY):
        if len(group) < 10:
            continue
        design = np.column_stack(
            [group[predictors], group.sex == "F", np.ones(len(group))]
        )
        slope = std_error = t = None
        if np.linalg.matrix_rank(design) == 5 and group.value.std() >= 1e-6:
            design_pinv = np.linalg.pinv(design)
            residuals = group.value - design @ (design_pinv @ group.value)
            slope = design_pinv[0] @ group.value
            std_error = math.sqrt(
                residuals
                @ residuals
                / (len(group) - 5)
                * (design_pinv[0] @ design_pinv[0])
            )
            t = slope / std_error if std_error >= 1e-9 else None
        rows.append((*key, len(group), slope, std_error, t))
    assert_same_rows(
        result,
        pd.DataFrame(
            rows, columns=[*ENTITY_KEY, "n_subjects", "slope", "std_error", "t_value"]
        ),
    )


def check_permutation_test(result: pa.Table, inputs: Inputs) -> None:
    rng = np.random.default_rng(1)
    rows = []
    estimates = result.to_pandas().set_index(ENTITY_KEY).p_value
    for key, a, b in inputs.status_groups(only_common=True):
        rows.append((*key, len(a), len(b), a.mean() - b.mean()))
        shuffled = rng.permuted(np.tile(np.concatenate([a, b]), (10_000, 1)), axis=1)
        differences = shuffled[:, : len(a)].mean(axis=1) - shuffled[:, len(a) :].mean(
            axis=1
        )
        p = np.mean(np.abs(differences) >= abs(a.mean() - b.mean()) - 1e-9)
        assert 0 < estimates[key] <= 1
        assert abs(estimates[key] - p) <= 0.005 + 0.16 * math.sqrt(p * (1 - p)), key
    expected = pd.DataFrame(rows, columns=[*ENTITY_KEY, "n_ir", "n_is", "difference"])
    assert_same_rows(result.drop_columns("p_value"), expected)


def check_coabundance_modules(result: pa.Table, inputs: Inputs) -> None:
    edges = [
        (row[:2], row[2:4])
        for row in inputs.specified("coabundance_network").itertuples(
            index=False, name=None
        )
    ]
    scores = pagerank(edges)
    rows = [
        (
            *node,
            sum(node in edge for edge in edges),
            *min(module),
            len(module),
            scores[node],
        )
        for module in components(edges)
        for node in module
    ]
    columns = [
        *ENTITY_KEY,
        "degree",
        "module_layer",
        "module_entity",
        "module_size",
        "hub_score",
    ]
    assert_same_rows(result, pd.DataFrame(rows, columns=columns))


def check_peak_identity_groups(result: pa.Table, inputs: Inputs) -> None:
    annotated = pd.concat(
        [inputs.annotations, inputs.specified("load_annotations")]
    ).query("peak_id != ''")
    edges = [
        (("peak_id", peak), (column, linked_id))
        for column in ("peak_id", "kegg_id", "hmdb_id")
        for peak, linked_id in zip(annotated.peak_id, annotated[column])
        if linked_id
    ]
    rows = []
    for component in components(edges):
        peaks = sorted(
            node_id for id_type, node_id in component if id_type == "peak_id"
        )
        rows += [(peak, peaks[0], len(peaks)) for peak in peaks]
    assert_same_rows(
        result, pd.DataFrame(rows, columns=["peak_id", "group_id", "group_size"])
    )


def check_sample_principal_components(result: pa.Table, inputs: Inputs) -> None:
    rows = []
    for layer in set(inputs.levels.layer[inputs.levels.common]):
        profiles = inputs.profiles(layer)
        _, singular_values, principal_axes = np.linalg.svd(
            profiles, full_matrices=False
        )
        for component, (sigma, axis) in enumerate(
            zip(singular_values[singular_values > 1e-8][:3], principal_axes), 1
        ):
            scores = profiles @ axis * np.sign(axis[np.abs(axis).argmax()])
            variance_share = sigma**2 / (singular_values @ singular_values)
            rows += [
                (layer, sample, component, score, variance_share)
                for sample, score in scores.items()
            ]
    assert_same_rows(
        result,
        pd.DataFrame(
            rows, columns=["layer", "sample_id", "component", "score", "variance_share"]
        ),
    )


def check_match_controls(result: pa.Table, inputs: Inputs) -> None:
    assert result.column_names == ["case_id", "control_id", "distance"]
    points = inputs.points.set_index("subject_id")
    assert sorted(result["case_id"].to_pylist()) == sorted(
        points.index[points.insulin_status == "IR"]
    )
    controls = dict(list(points[points.insulin_status == "IS"].groupby("sex")))
    for match in result.to_pylist():
        case = points.loc[match["case_id"]]
        if case.sex not in controls:
            assert match["control_id"] is None and match["distance"] is None
            continue
        distances = np.hypot(
            (controls[case.sex].age - case.age) / 5,
            (controls[case.sex].bmi - case.bmi) / 2,
        )
        np.testing.assert_allclose(
            [match["distance"], distances[match["control_id"]]],
            distances.min(),
            1e-12,
            1e-9,
        )


def check_scatter_sample(result: pa.Table, inputs: Inputs) -> None:
    assert result.column_names == [
        "age_low",
        "bmi_low",
        "point_no",
        "subject_id",
        "age",
        "bmi",
        "weight",
    ]
    sampled = result.to_pandas()
    assert sampled.subject_id.is_unique and len(sampled.merge(inputs.points)) == len(
        sampled
    )
    assert (sampled.age_low == sampled.age // 5 * 5).all() and (
        sampled.bmi_low == sampled.bmi // 2 * 2
    ).all()
    for age_low, bmi_low, n in inputs.specified("scatter_grid").itertuples(index=False):
        cell = sampled[(sampled.age_low == age_low) & (sampled.bmi_low == bmi_low)]
        assert sorted(cell.point_no) == list(range(1, min(n, 5) + 1))
        assert (cell.weight == n / len(cell)).all()


def check_approx_reference_ranges(result: pa.Table, inputs: Inputs) -> None:
    assert result.column_names == [*ENTITY_KEY, "n_values", "p025", "p500", "p975"]
    unchecked = {
        key: group.to_numpy()
        for key, group in inputs.finite.groupby(ENTITY_KEY).abundance
    }
    for layer, entity, n, *estimates in result.to_pandas().itertuples(index=False):
        values = unchecked.pop((layer, entity))
        assert (
            n == len(values)
            and values.min()
            <= estimates[0]
            <= estimates[1]
            <= estimates[2]
            <= values.max()
        )
        for q, estimate in zip((0.025, 0.5, 0.975), estimates):
            assert (values < estimate).sum() <= (q + 0.005) * n + 1
            assert (values <= estimate).sum() >= (q - 0.005) * n - 1
    assert not unchecked


def check_approx_distinct_coverage(result: pa.Table, inputs: Inputs) -> None:
    detected = inputs.finite.query("abundance > 0").merge(inputs.samples)
    rollups = [
        detected.assign(grain="layer", entity_id=""),
        detected.assign(grain="study", layer="", entity_id=""),
    ]
    expected = (
        pd.concat([detected.assign(grain="entity"), *rollups])
        .groupby(["grain", *ENTITY_KEY], as_index=False)
        .agg(
            n_rows=("sample_id", "size"),
            samples=("sample_id", "nunique"),
            subjects=("subject_id", "nunique"),
        )
    )
    assert_same_rows(
        result.drop_columns(["n_samples", "n_subjects"]),
        expected.drop(columns=["samples", "subjects"]),
    )
    joined = expected.merge(result.to_pandas())
    exact = joined[["samples", "subjects"]].to_numpy()
    estimates = joined[["n_samples", "n_subjects"]].to_numpy()
    errors = np.abs(estimates - exact)
    assert (estimates >= 1).all() and (errors <= np.maximum(0.15 * exact, 3)).all()
    assert (errors <= np.maximum(0.05 * exact, 1)).sum() >= 0.95 * errors.size


def check_approx_similar_samples(result: pa.Table, inputs: Inputs) -> None:
    assert result.column_names == [
        "sample_id",
        "position",
        "neighbour_id",
        "similarity",
    ]
    profiles = inputs.profiles("metabolome")
    norms = np.linalg.norm(profiles, axis=1)
    assert_near_neighbours(
        result.to_pandas(), profiles[norms >= 1e-9].div(norms[norms >= 1e-9], axis=0), 5
    )


def assert_near_neighbours(
    actual: pd.DataFrame, unit_vectors: pd.DataFrame, k: int
) -> None:
    k = max(0, min(k, len(unit_vectors) - 1))
    assert len(actual) == k * len(unit_vectors)
    if actual.empty:
        return
    actual = actual.set_axis(
        ["id", "position", "neighbour_id", "similarity"], axis=1
    ).sort_values(["id", "position"])
    cosines = unit_vectors.to_numpy() @ unit_vectors.to_numpy().T - 3 * np.eye(
        len(unit_vectors)
    )
    query_idx = unit_vectors.index.get_indexer(actual.id)
    neighbour_idx = unit_vectors.index.get_indexer(actual.neighbour_id)
    assert not actual.duplicated(["id", "neighbour_id"]).any()
    assert (actual.position.to_numpy().reshape(-1, k) == np.arange(1, k + 1)).all()
    assert (np.diff(actual.similarity.to_numpy().reshape(-1, k)) <= 0).all()
    np.testing.assert_allclose(
        actual.similarity, cosines[query_idx, neighbour_idx], atol=1e-9
    )
    assert np.mean(actual.similarity >= np.sort(cosines)[query_idx, -k] - 1e-9) >= 0.8


def check_cluster_subjects(result: pa.Table, inputs: Inputs) -> None:
    assert result.column_names == ["subject_id", "cluster_no", "distance"]
    actual = result.to_pandas().set_index("subject_id")
    values = inputs.subject_values
    assert sorted(actual.index) == sorted(set(values.subject_id))
    wide = (
        values[values.common]
        .pivot(index="subject_id", columns=ENTITY_KEY, values="value")
        .reindex(actual.index)
    )
    profiles = (wide - wide.mean()).fillna(0).to_numpy()
    clusters = sorted(set(actual.cluster_no))
    assert set(clusters) <= {1, 2, 3, 4} and len(clusters) >= min(
        4, len({*map(tuple, profiles.round(9))})
    )
    if not clusters:
        return
    centroids = [
        profiles[actual.cluster_no == cluster].mean(axis=0) for cluster in clusters
    ]
    distances = np.column_stack(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[
        np.arange(len(actual)), np.searchsorted(clusters, actual.cluster_no)
    ]
    np.testing.assert_allclose(actual.distance, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert (
        assigned_distances @ assigned_distances
        <= 0.93 * np.square(profiles).sum() + 1e-12
    )


def check_predict_missing_levels(result: pa.Table, inputs: Inputs) -> None:
    assert result.column_names == [
        "layer",
        "sample_id",
        "entity_id",
        "level",
        "held_out",
        "predicted",
    ]
    cells = inputs.specified("export_feature_matrix")
    expected = cells.assign(level=np.log2(1 + cells.amount)).drop(
        columns=["position", "amount"]
    )
    assert_same_rows(result.drop_columns(["held_out", "predicted"]), expected)
    actual = result.to_pandas()
    assert (
        np.isfinite(actual.predicted).all()
        and actual.level[actual.held_out].notna().all()
    )
    if actual.level.count() >= 500:
        assert 0.08 <= actual.held_out.sum() / actual.level.count() <= 0.12
    for _, layer_df in actual.groupby("layer"):
        if layer_df.sample_id.nunique() >= 200:
            holdout = layer_df[layer_df.held_out]
            means = holdout.entity_id.map(
                layer_df[~layer_df.held_out].groupby("entity_id")["level"].mean()
            )
            assert np.linalg.norm(
                holdout.predicted - holdout.level
            ) <= 0.9 * np.linalg.norm(means - holdout.level)


def _validate_folds(
    result: pa.Table, inputs: Inputs, label_col: str, expected_labels: pd.Series
) -> pd.DataFrame:
    is_measured = inputs.subjects.subject_id.isin(inputs.subject_values.subject_id)
    measured = inputs.subjects.assign(**{label_col: expected_labels})[is_measured]
    assert_same_rows(
        result.select(["subject_id", label_col]), measured[["subject_id", label_col]]
    )
    actual = result.to_pandas()
    assert (actual.fold.isna() == actual[label_col].isna()).all()
    fold_sizes = [(actual.fold == fold).sum() for fold in range(1, 6)]
    assert (
        sum(fold_sizes) == actual.fold.count()
        and max(fold_sizes) - min(fold_sizes) <= 1
    )
    return actual


def check_predict_insulin_status(result: pa.Table, inputs: Inputs) -> None:
    assert result.column_names == ["subject_id", "label", "fold", "probability"]
    actual = _validate_folds(
        result, inputs, "label", inputs.subjects.insulin_status.map({"IR": 1, "IS": 0})
    )
    assert actual.probability.between(0, 1).all()
    if min((actual.label == 0).sum(), (actual.label == 1).sum()) >= 50:
        assert area_under_roc(actual.label, actual.probability) >= 0.7


def check_predict_sspg_level(result: pa.Table, inputs: Inputs) -> None:
    assert result.column_names == ["subject_id", "sspg_level", "fold", "predicted"]
    actual = _validate_folds(
        result, inputs, "sspg_level", inputs.subjects.sspg_level.where(np.isfinite)
    )
    assert np.isfinite(actual.predicted).all()
    if actual.fold.count() >= 100:
        assert (
            math.sqrt(((actual.predicted - actual.sspg_level) ** 2).mean())
            <= 0.85 * actual.sspg_level.std()
        )


def check_score_delivered_subjects(result: pa.Table, inputs: Inputs) -> None:
    actual = result.to_pandas()
    cells = inputs.specified("load_abundance_matrices")
    valid_cells = cells[np.isfinite(cells.abundance) & (cells.abundance >= 0)]
    assert sorted(actual.subject_id) == sorted(
        {sample_id.split("-")[0] for sample_id in valid_cells.sample_id}
    )
    assert actual.probability.between(0, 1).all()
    new_subjects = actual[~actual.subject_id.isin(inputs.subjects.subject_id)].merge(
        inputs.specified("load_subjects")
    )
    labels = new_subjects.insulin_status.map({"IR": 1, "IS": 0})
    if min((labels == 0).sum(), (labels == 1).sum()) >= 20:
        assert area_under_roc(labels, new_subjects.probability) >= 0.7


def check_retract_delivery(result: pa.Table, inputs: Inputs) -> None:
    load_queries = {
        "subjects": sql.load_statement("load_subjects"),
        "samples": sql.load_statement("load_samples_and_visits"),
        "visits": f"SELECT subject_id, visit_id FROM ({sql.load_statement('load_samples_and_visits')})",
        **{layer: sql.load_statement(f"load_{layer}") for layer in LAYERS},
        "annotations": sql.load_statement("load_annotations"),
        "rejects": f"SELECT file_id, * EXCLUDE (file_id) FROM ({sql.load_statement('load_rejects')})",
    }
    retracted_files_sql = "SELECT file_id FROM main.input_files WHERE starts_with(file_path, 'inbox/goguri/')"
    filtered_ctes = ", ".join(
        f"{table} AS (FROM main.{table} WHERE file_id NOT IN ({retracted_files_sql}))"
        for table in (
            "input_files",
            "subject_lines",
            "matrix_lines",
            "annotation_lines",
        )
    )
    expected = []
    for name, query in load_queries.items():
        before, after = (
            Counter(zip(*run_sql(statement, inputs.folder).to_pydict().values()))
            for statement in (query, f"WITH {filtered_ctes} SELECT * FROM ({query})")
        )
        counts = [
            rows.total() for rows in (before, before - after, after - before, after)
        ]
        expected.append((name, *counts, len({row[0] for row in after})))
    columns = ["table_name", "n_before", "n_removed", "n_added", "n_after", "n_keys"]
    assert_same_rows(result, pd.DataFrame(expected, columns=columns))


CHECKS = {
    name.removeprefix("check_"): check
    for name, check in dict(vars()).items()
    if name.startswith("check_")
}
