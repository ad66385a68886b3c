"""The nine standard queries, parameterized with this cohort's subjects, peaks and genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaylake.analysis import questions
from assaylake.sources.exports import read_tsv, write_tsv
from assaylake.sources.tables import Tables
from assaylake.workspace import new_temp_path

QUESTION_PARAMETERS = questions.QuestionParameters(
    visits_subject="PU7K2LD",
    peaks=(
        "negH_118.0412_3.1",
        "negH_142.0937_6.8",
        "negH_157.0261_2.6",
        "negH_157.0261_4.9",
    ),
    abundance_entity="TAVOX1",
    abundance_subject="PU7K2LD",
)


def subjects_older_than(spark: SparkSession, folder: str) -> DataFrame:
    """Return subjects older than 70, with their ages."""
    return questions.subjects_older_than(
        Tables(spark, folder).subjects, QUESTION_PARAMETERS.older_than
    )


def subjects_in_bmi_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return female subjects with a BMI from 18.5 to 24.9, sorted by id descending."""
    subjects = Tables(spark, folder).subjects
    return questions.subjects_in_bmi_range(
        subjects,
        QUESTION_PARAMETERS.sex,
        QUESTION_PARAMETERS.bmi_low,
        QUESTION_PARAMETERS.bmi_high,
    )


def subject_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the visits of the configured subject, who has the most follow-up in this cohort."""
    return questions.subject_visits(
        Tables(spark, folder).visits, QUESTION_PARAMETERS.visits_subject
    )


def subjects_with_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return insulin-resistant subjects with metabolome measurements."""
    tables = Tables(spark, folder)
    return questions.subjects_with_measurements(
        tables.subjects,
        tables.samples,
        tables.measurements,
        QUESTION_PARAMETERS.insulin_status,
        QUESTION_PARAMETERS.measured_layer,
    )


def kegg_ids_for_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct KEGG ids for the four configured peaks."""
    return questions.kegg_ids_for_peaks(
        Tables(spark, folder).annotations, QUESTION_PARAMETERS.peaks
    )


def age_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, maximum and mean age."""
    return questions.age_summary(Tables(spark, folder).subjects)


def frequent_pathways(spark: SparkSession, folder: str) -> DataFrame:
    """Return pathways with at least ten annotations, sorted by count descending."""
    return questions.frequent_pathways(
        Tables(spark, folder).annotations, QUESTION_PARAMETERS.min_annotations
    )


def max_abundance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum abundance across samples for the configured transcript and subject."""
    tables = Tables(spark, folder)
    return questions.max_abundance(
        tables.measurements,
        tables.samples,
        QUESTION_PARAMETERS.abundance_layer,
        QUESTION_PARAMETERS.abundance_entity,
        QUESTION_PARAMETERS.abundance_subject,
    )


def age_bmi_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data points for the age vs. BMI scatter plot."""
    return questions.age_bmi_pairs(Tables(spark, folder).subjects)


def export_answers_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all nine query results as TSV, read them back, and union them into one DataFrame."""
    answers = questions.export_answers(
        Tables(spark, folder).study,
        new_temp_path(spark, "answers"),
        QUESTION_PARAMETERS,
    )
    return questions.union_answers(answers)


def export_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Export each subject's id, age, BMI and SSPG as TSV and read the result back."""
    measures = Tables(spark, folder).subjects.select(
        "subject_id", "age", "bmi", "sspg_level"
    )
    output_path = new_temp_path(spark, "measures")
    write_tsv(measures, output_path)
    return read_tsv(spark, output_path, measures.schema)
