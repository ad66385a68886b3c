"""Queries for the nine standard questions about a study."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import is_not_null_or_nan
from assaylake.model import Study
from assaylake.operators.reshape import union_all
from assaylake.sources.exports import read_tsv, write_tsv
from assaylake.workspace import run_concurrently


def subjects_older_than(subjects: DataFrame, age: float) -> DataFrame:
    """Return the id and age of subjects strictly older than ``age``."""
    return subjects.where((F.col("age") > age) & is_not_null_or_nan("age")).select(
        "subject_id", "age"
    )


def subjects_in_bmi_range(
    subjects: DataFrame, sex: str, min_bmi: float, max_bmi: float
) -> DataFrame:
    """Return subjects of the given sex within an inclusive BMI range, ordered by id descending."""
    matching = subjects.where(
        (F.col("sex") == sex) & F.col("bmi").between(min_bmi, max_bmi)
    )
    return matching.select("subject_id").orderBy(F.desc("subject_id"))


def subject_visits(visits: DataFrame, subject_id: str) -> DataFrame:
    """Return the visit ids of one subject."""
    return visits.where(F.col("subject_id") == subject_id).select("visit_id")


def subjects_with_measurements(
    subjects: DataFrame,
    samples: DataFrame,
    measurements: DataFrame,
    status: str,
    layer: str,
) -> DataFrame:
    """Return subjects with the given insulin status and a registered sample measured in ``layer``."""
    measured_samples = (
        measurements.where(F.col("layer") == layer).select("sample_id").distinct()
    )
    measured_subjects = (
        samples.join(measured_samples, "sample_id", "left_semi")
        .select("subject_id")
        .distinct()
    )
    with_status = subjects.where(F.col("insulin_status") == status).select("subject_id")
    return with_status.join(measured_subjects, "subject_id", "left_semi")


def kegg_ids_for_peaks(annotations: DataFrame, peak_ids: Sequence[str]) -> DataFrame:
    """Return the distinct KEGG ids of the given peaks, including the empty string for unknown ids."""
    return (
        annotations.where(F.col("peak_id").isin(list(peak_ids)))
        .select("kegg_id")
        .distinct()
    )


def age_summary(subjects: DataFrame) -> DataFrame:
    """Return the minimum, maximum and mean age in one row, with nulls if no age is known."""
    return subjects.where(is_not_null_or_nan("age")).agg(
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg("age").alias("avg_age"),
    )


def frequent_pathways(annotations: DataFrame, min_count: int) -> DataFrame:
    """Return pathways with at least ``min_count`` annotation rows, most frequent first."""
    return (
        annotations.where(F.col("pathway") != "")
        .groupBy("pathway")
        .agg(F.count("*").alias("annotation_count"))
        .where(F.col("annotation_count") >= min_count)
        .orderBy(F.desc("annotation_count"), "pathway")
    )


def max_abundance(
    measurements: DataFrame,
    samples: DataFrame,
    layer: str,
    entity_id: str,
    subject_id: str,
) -> DataFrame:
    """Return one row with an entity's maximum abundance across a subject's samples.

    Pre-aggregates by sample, so a sample with many replicate runs contributes only one row to the join.
    """
    matches_entity = (F.col("layer") == layer) & (F.col("entity_id") == entity_id)
    max_expr = F.max("abundance").alias("abundance")
    return (
        measurements.where(matches_entity & is_not_null_or_nan("abundance"))
        .groupBy("sample_id")
        .agg(max_expr)
        .join(samples.where(F.col("subject_id") == subject_id), "sample_id")
        .agg(max_expr.alias("max_abundance"))
    )


def age_bmi_pairs(subjects: DataFrame) -> DataFrame:
    """Return the age and BMI of every subject who has both."""
    return subjects.where(is_not_null_or_nan("age") & is_not_null_or_nan("bmi")).select(
        "age", "bmi"
    )


@dataclass(frozen=True)
class QuestionParameters:
    """Query parameters. The defaults are the ids and thresholds of the standard report."""

    older_than: float = 70.0
    sex: str = "F"
    bmi_low: float = 18.5
    bmi_high: float = 24.9
    visits_subject: str = "ZNQOVZV"
    insulin_status: str = "IR"
    measured_layer: str = "metabolome"
    peaks: tuple[str, ...] = (
        "nHILIC_121.0505_3.5",
        "nHILIC_130.0872_6.3",
        "nHILIC_133.0506_2.3",
        "nHILIC_133.0506_4.4",
    )
    min_annotations: int = 10
    abundance_layer: str = "transcriptome"
    abundance_entity: str = "A1BG"
    abundance_subject: str = "ZOZOW1T"


QUESTIONS: Mapping[int, Callable[[Study, QuestionParameters], DataFrame]] = {
    1: lambda study, p: subjects_older_than(study.subjects, p.older_than),
    2: lambda study, p: subjects_in_bmi_range(
        study.subjects, p.sex, p.bmi_low, p.bmi_high
    ),
    3: lambda study, p: subject_visits(study.visits, p.visits_subject),
    4: lambda study, p: subjects_with_measurements(
        study.subjects,
        study.samples,
        study.measurements,
        p.insulin_status,
        p.measured_layer,
    ),
    5: lambda study, p: kegg_ids_for_peaks(study.annotations, p.peaks),
    6: lambda study, p: age_summary(study.subjects),
    7: lambda study, p: frequent_pathways(study.annotations, p.min_annotations),
    8: lambda study, p: max_abundance(
        study.measurements,
        study.samples,
        p.abundance_layer,
        p.abundance_entity,
        p.abundance_subject,
    ),
    9: lambda study, p: age_bmi_pairs(study.subjects),
}


def answer_question(
    study: Study, number: int, parameters: QuestionParameters = QuestionParameters()
) -> DataFrame:
    """Return the result for the given question number."""
    if number not in QUESTIONS:
        raise ValueError(
            f"questions are numbered from 1 to {len(QUESTIONS)}, not {number}"
        )
    return QUESTIONS[number](study, parameters)


def export_answers(
    study: Study, output_dir: str, parameters: QuestionParameters = QuestionParameters()
) -> dict[int, DataFrame]:
    """Write each answer as TSV to ``<output_dir>/question_<number>`` and return DataFrames that read the exports."""
    spark = study.subjects.sparkSession

    def export_answer(number: int) -> DataFrame:
        df = answer_question(study, number, parameters)
        output_path = f"{output_dir}/question_{number}"
        write_tsv(df, output_path)
        return read_tsv(spark, output_path, df.schema)

    return dict(
        zip(
            QUESTIONS,
            run_concurrently(spark, *(partial(export_answer, n) for n in QUESTIONS)),
        )
    )


def union_answers(answers: Mapping[int, DataFrame]) -> DataFrame:
    """Union the answers under a common schema: ``question``, a string ``label`` and three value columns."""
    return union_all(_to_common_schema(number, df) for number, df in answers.items())


def _to_common_schema(number: int, df: DataFrame) -> DataFrame:
    label_col = next((name for name, dtype in df.dtypes if dtype == "string"), "NULL")
    value_cols = iter(name for name, dtype in df.dtypes if dtype != "string")
    return df.selectExpr(
        f"{number} AS question",
        f"CAST({label_col} AS string) AS label",
        *(
            f"CAST({next(value_cols, 'NULL')} AS double) AS value_{index}"
            for index in (1, 2, 3)
        ),
    )
