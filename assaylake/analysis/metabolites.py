"""Analyses of metabolite peaks by annotated pathway, chemical class and compound."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.analysis.association import welch_tests, with_q_values
from assaylake.analysis.levels import filter_layers
from assaylake.functions.distributions import hypergeometric_sf
from assaylake.functions.numbers import EPSILON
from assaylake.operators.skew import lookup, with_group_aggregates
from assaylake.workspace import materialize


def pathway_scores(levels: DataFrame, annotations: DataFrame) -> DataFrame:
    """Score each pathway's activity per sample as the mean z-score of its peaks."""
    levels = materialize(_filter_metabolome(levels))
    peak_stats = (
        levels.groupBy("entity_id")
        .agg(F.avg("level").alias("mean"), F.stddev_samp("level").alias("sd"))
        .where(F.col("sd") >= EPSILON)
    )
    pathway_peaks = materialize(
        _memberships(annotations, "pathway").join(peak_stats, "entity_id")
    )
    z_score = (F.col("level") - F.col("mean")) / F.col("sd")
    return (
        lookup(levels, pathway_peaks, ["entity_id"])
        .groupBy("sample_id", "pathway")
        .agg(F.count("*").alias("n_peaks"), F.avg(z_score).alias("score"))
    )


def pathway_enrichment(
    levels: DataFrame,
    samples: DataFrame,
    subjects: DataFrame,
    annotations: DataFrame,
    p_value_cutoff: float = 0.05,
    min_peaks: int = 3,
) -> DataFrame:
    """Test each pathway for over-representation of peaks that differ by insulin status.

    The background set for the hypergeometric test is all tested peaks with a pathway annotation.
    """
    tested_peaks = welch_tests(_filter_metabolome(levels), samples, subjects).select(
        "entity_id", (F.col("p_value") < p_value_cutoff).alias("is_hit")
    )
    pathway_peaks = materialize(
        _memberships(annotations, "pathway").join(tested_peaks, "entity_id")
    ).dropna()
    count_aggregates = [
        F.count("*").alias("n_peaks"),
        F.count_if("is_hit").alias("n_hits"),
    ]
    total_peaks, total_hits = map(
        F.lit, pathway_peaks.drop("pathway").distinct().agg(*count_aggregates).first()
    )
    n_peaks = F.col("n_peaks")
    n_hits = F.col("n_hits")
    pathways = (
        pathway_peaks.groupBy("pathway")
        .agg(*count_aggregates)
        .where(n_peaks >= min_peaks)
    )
    tests = pathways.withColumns(
        {
            "expected_hits": n_peaks * F.try_divide(total_hits, total_peaks),
            "p_value": hypergeometric_sf(n_hits, n_peaks, total_hits, total_peaks),
        }
    )
    return with_q_values(tests, [], "pathway")


def chemical_class_composition(amounts: DataFrame, annotations: DataFrame) -> DataFrame:
    """Aggregate each sample's amounts by chemical class.

    An ambiguous peak is split equally among its classes, so the fractions sum to 1. Peaks
    without a class are grouped under the empty string.
    """
    classes = _memberships_with_counts(annotations, "chemical_class")
    allocated_amount = F.col("amount") / F.coalesce("n_memberships", F.lit(1))
    return (
        lookup(_filter_metabolome(amounts), classes, ["entity_id"], "left")
        .fillna("", "chemical_class")
        .repartition("sample_id")
        .groupBy("sample_id", "chemical_class")
        .agg(F.count("*").alias("n_peaks"), F.sum(allocated_amount).alias("amount"))
        .withColumn(
            "fraction",
            F.try_divide(
                "amount", F.sum("amount").over(Window.partitionBy("sample_id"))
            ),
        )
    )


def compound_abundance(amounts: DataFrame, annotations: DataFrame) -> DataFrame:
    """Sum amounts per sample and KEGG compound, with a subtotal for peaks that map only to that compound."""
    compounds = _memberships_with_counts(annotations, "kegg_id")
    unambiguous_amount = F.when(F.col("n_memberships") == 1, F.col("amount")).otherwise(
        0.0
    )
    return (
        lookup(_filter_metabolome(amounts), compounds, ["entity_id"])
        .groupBy("sample_id", "kegg_id")
        .agg(
            F.count("*").alias("n_peaks"),
            F.sum("amount").alias("amount"),
            F.sum(unambiguous_amount).alias("unambiguous_amount"),
        )
    )


def _filter_metabolome(cells: DataFrame) -> DataFrame:
    return filter_layers(cells, "metabolome")


def _memberships(annotations: DataFrame, column: str) -> DataFrame:
    """Return the distinct pairs of peak ID (as ``entity_id``) and non-empty annotation in ``column``."""
    annotated = annotations.where(F.col(column) != "")
    return annotated.select(F.col("peak_id").alias("entity_id"), column).distinct()


def _memberships_with_counts(annotations: DataFrame, column: str) -> DataFrame:
    pairs = materialize(_memberships(annotations, column))
    return with_group_aggregates(
        pairs, ["entity_id"], F.count("*").alias("n_memberships")
    )
