"""Summary, normalization and statistical analysis jobs, run with standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake.analysis import (
    association,
    batches,
    cohort,
    longitudinal,
    matrices,
    metabolites,
    mixed_models,
    network,
    normalization,
    peaks,
    permutation,
    summaries,
)
from assaylake.analysis.levels import compute_amounts, filter_layers, compute_levels
from assaylake.ingest.annotations import extract_annotations, parse_annotation_lines
from assaylake.ingest.merge import preview_subject_merge
from assaylake.sources.exports import read_matrices
from assaylake.sources.tables import Tables
from assaylake.workspace import new_temp_path


def cohort_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize age, BMI and SSPG for the whole cohort and by race, sex and insulin status."""
    return cohort.cohort_characteristics(Tables(spark, folder).subjects)


def subject_layer_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the samples per subject that were measured in each layer and in all three layers."""
    tables = Tables(spark, folder)
    return cohort.subject_layer_coverage(
        tables.subjects, tables.samples, tables.measurements
    )


def scatter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Bin the age vs. BMI scatter plot into a grid and count the points per cell."""
    return cohort.scatter_grid(Tables(spark, folder).subjects)


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weighted random sample of five subjects per cell of the age vs. BMI grid."""
    return cohort.scatter_sample(Tables(spark, folder).subjects)


def match_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Match each insulin-resistant subject to the most similar insulin-sensitive control of the same sex."""
    return cohort.match_controls(Tables(spark, folder).subjects)


def build_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """Join measurements to clinical records, write the result partitioned by layer, and read it back."""
    tables = Tables(spark, folder)
    output_path = new_temp_path(spark, "analysis")
    return cohort.write_analysis_table(
        tables.measurements, tables.samples, tables.subjects, output_path
    )


def entity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the detection frequency and abundance distribution of each gene, protein and peak."""
    return summaries.entity_summary(Tables(spark, folder).measurements)


def subject_entity_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum abundance per subject and entity, with the visit at which it was measured."""
    tables = Tables(spark, folder)
    return summaries.subject_entity_maxima(tables.measurements, tables.samples)


def top_entities_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most abundant entities per sample and layer."""
    return summaries.top_entities_per_sample(Tables(spark, folder).measurements)


def most_variable_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty common entities per layer that vary most across samples."""
    return summaries.most_variable_entities(
        compute_levels(Tables(spark, folder).measurements)
    )


def approx_reference_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each entity's median and central 95% reference range."""
    return summaries.approx_ranges(Tables(spark, folder).measurements)


def approx_distinct_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct samples and subjects with a detection per entity, per layer and overall."""
    tables = Tables(spark, folder)
    return summaries.approx_distinct_coverage(tables.measurements, tables.samples)


def normalize_per_million(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each amount to parts per million of the total for its sample and layer."""
    return normalization.measurements_per_million(Tables(spark, folder).measurements)


def median_ratio_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sample's size factor as its median ratio to the layer's reference profile."""
    return normalization.median_ratio_factors(
        compute_amounts(Tables(spark, folder).measurements, stored=True)
    )


def quantile_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Quantile-normalize abundances so that all samples in a layer have the same distribution."""
    return normalization.quantile_normalize(Tables(spark, folder).measurements)


def median_polish(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each layer's levels into robust sample and entity effects."""
    return normalization.median_polish(
        compute_levels(Tables(spark, folder).measurements, stored=True)
    )


def impute_and_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Build a dense, standardized matrix per layer, imputing low values for undetected cells."""
    return matrices.impute_and_standardize(
        compute_amounts(Tables(spark, folder).measurements, stored=True)
    )


def export_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Export each layer's common entities as a wide text matrix and read the cells back."""
    output_path = new_temp_path(spark, "matrices")
    matrices.export_feature_matrix(
        compute_amounts(Tables(spark, folder).measurements, stored=True), output_path
    )
    return read_matrices(spark, output_path).withColumnRenamed("value", "amount")


def center_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Center the delivered levels by removing each file's batch offset."""
    return batches.center_batches(Tables(spark, folder).matrix_lines)


def empirical_bayes_batch_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Remove per-file location and scale batch effects from the delivered levels, preserving clinical effects."""
    tables = Tables(spark, folder)
    subjects = preview_subject_merge(tables.subjects, tables.subject_lines)
    return batches.empirical_bayes_correction(tables.matrix_lines, subjects)


def visit_to_visit_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each level's change from the subject's previous visit and from the first visit."""
    tables = Tables(spark, folder)
    return longitudinal.visit_to_visit_change(
        compute_levels(tables.measurements), tables.samples
    )


def personal_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find levels that are outliers relative to the subject's own typical level."""
    tables = Tables(spark, folder)
    return longitudinal.personal_outliers(
        compute_levels(tables.measurements), tables.samples
    )


def subject_variance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each entity's variance that is between subjects rather than within subjects."""
    tables = Tables(spark, folder)
    return longitudinal.subject_variance_share(
        compute_levels(tables.measurements), tables.samples
    )


def longitudinal_mixed_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a mixed model per entity to test whether its trend over visits differs by insulin status."""
    tables = Tables(spark, folder)
    levels = compute_levels(tables.measurements, stored=True)
    return mixed_models.longitudinal_mixed_models(
        levels, tables.samples, tables.subjects
    )


def targeted_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each targeted assay's annual trend by insulin status, using mixed models over visit dates."""
    tables = Tables(spark, folder)
    return mixed_models.longitudinal_mixed_models(
        compute_levels(tables.targeted_measurements),
        tables.samples,
        tables.subjects,
        visit_dates=tables.visit_dates,
    )


def differential_abundance(spark: SparkSession, folder: str) -> DataFrame:
    """Run Welch's t-test per entity between insulin-resistant and insulin-sensitive subjects, with q-values."""
    tables = Tables(spark, folder)
    levels = compute_levels(tables.measurements, stored=True)
    return association.differential_abundance(levels, tables.samples, tables.subjects)


def permutation_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run a permutation test per common entity between insulin-resistant and insulin-sensitive subjects."""
    tables = Tables(spark, folder)
    return permutation.permutation_test(
        compute_levels(tables.measurements, stored=True),
        tables.samples,
        tables.subjects,
    )


def clinical_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entity's Spearman correlation with age, BMI and SSPG."""
    tables = Tables(spark, folder)
    return association.clinical_rank_correlation(
        tables.measurements, tables.samples, tables.subjects
    )


def adjusted_sspg_association(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each entity's association with SSPG, adjusted for age, BMI and sex."""
    tables = Tables(spark, folder)
    levels = compute_levels(tables.measurements, stored=True)
    return association.adjusted_sspg_association(
        levels, tables.samples, tables.subjects
    )


def transcript_protein_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the concordance between each protein and the transcript of the same name."""
    measurements = filter_layers(
        Tables(spark, folder).measurements, "transcriptome", "proteome"
    )
    return association.transcript_protein_concordance(compute_levels(measurements))


def coabundance_network(spark: SparkSession, folder: str) -> DataFrame:
    """Find correlated pairs of common entities, within and across layers."""
    return network.coabundance_network(
        compute_levels(Tables(spark, folder).measurements, stored=True)
    )


def coabundance_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the co-abundance network, using PageRank as each node's hub score."""
    return network.coabundance_modules(
        compute_levels(Tables(spark, folder).measurements, stored=True)
    )


def pathway_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the activity of each metabolic pathway in each sample."""
    tables = Tables(spark, folder)
    return metabolites.pathway_scores(
        compute_levels(_get_peak_measurements(tables)), tables.annotations
    )


def pathway_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Test each pathway for enrichment in peaks that differ by insulin status, with p-values and q-values."""
    tables = Tables(spark, folder)
    levels = compute_levels(_get_peak_measurements(tables))
    return metabolites.pathway_enrichment(
        levels, tables.samples, tables.subjects, tables.annotations
    )


def chemical_class_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each sample's metabolome signal by chemical class."""
    tables = Tables(spark, folder)
    return metabolites.chemical_class_composition(
        compute_amounts(_get_peak_measurements(tables)), tables.annotations
    )


def compound_abundance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each sample's peak amounts by KEGG compound."""
    tables = Tables(spark, folder)
    return metabolites.compound_abundance(
        compute_amounts(_get_peak_measurements(tables)), tables.annotations
    )


def align_delivered_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Match newly annotated peaks to measured peaks by mass and retention time."""
    tables = Tables(spark, folder)
    measured_peaks = _get_peak_measurements(tables).withColumnRenamed(
        "entity_id", "peak_id"
    )
    return peaks.align_peaks(
        extract_annotations(parse_annotation_lines(tables.annotation_lines)),
        measured_peaks,
    )


def peak_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group stored and delivered peaks that are transitively linked by shared registry ids."""
    tables = Tables(spark, folder)
    delivered_annotations = extract_annotations(
        parse_annotation_lines(tables.annotation_lines)
    ).drop("file_id")
    return peaks.peak_identity_groups(
        tables.annotations.unionByName(delivered_annotations)
    )


def _get_peak_measurements(tables: Tables) -> DataFrame:
    return filter_layers(tables.measurements, "metabolome")
