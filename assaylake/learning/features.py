"""Build one feature vector (profile) per subject from the common entities of all three layers."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.analysis.levels import Panel, common_entities, samples_with_subjects
from assaylake.functions.numbers import MIN_SD
from assaylake.operators.reshape import union_all
from assaylake.operators.vectors import assemble_vectors
from assaylake.workspace import materialize

_VALUES_PER_TASK = 500_000


def subject_profiles(
    levels: DataFrame, samples: DataFrame, subjects: DataFrame
) -> tuple[DataFrame, Panel]:
    """Return each measured subject's ``values``, and the panel with each entity's ``mean_value``.

    Each feature is the subject's mean level centred on the mean across subjects, or 0 if missing.
    No clinical columns are read, which prevents label leakage.
    """
    levels = materialize(levels)
    panel = Panel.of(common_entities(levels))
    sample_subjects = samples_with_subjects(
        samples.select("sample_id", "subject_id"), subjects.select("subject_id")
    )
    parts = panel.subject_means(levels, sample_subjects)
    width = F.lit(panel.total_width)
    vectors = materialize(
        union_all(
            assemble_vectors(part, ["subject_id"], part["value"], width, colocated=True)
            for part in parts
        )
    )
    exploded = vectors.select(F.posexplode("values").alias("index", "value"))
    means = exploded.groupBy((F.col("index") + 1).alias("position")).agg(
        F.avg("value").alias("mean_value")
    )
    entities = materialize(panel.across_layers.join(means, "position"))
    mean_vector = F.sort_array(F.collect_list(F.struct("position", "mean_value")))[
        "mean_value"
    ]
    broadcast_means = F.broadcast(entities.agg(mean_vector.alias("means")))
    # An entity missing for every subject has a null mean, and is dropped from both the vectors and the panel.
    centred = F.array_compact(
        F.zip_with(
            "values", "means", lambda value, mean: F.coalesce(value, mean) - mean
        )
    )
    profiles = vectors.crossJoin(broadcast_means).select(
        "subject_id", centred.alias("values")
    )
    return profiles, Panel.of(
        entities.where(F.isnotnull("mean_value")).drop("position")
    )


def prepare_training_data(profiles: DataFrame, width: int) -> DataFrame:
    """Convert the ``values`` of materialized profiles to MLlib ``features`` and coalesce small partitions.

    Training runs one job per iteration, so scheduling overhead would dominate with tiny partitions.
    """
    n_partitions = 1 + profiles.count() * width // _VALUES_PER_TASK
    # Round the values, or MLlib's standardisation would amplify a constant feature's floating-point noise into a signal.
    rounded = F.transform("values", lambda value: F.rint(value / MIN_SD) * MIN_SD)
    return profiles.coalesce(n_partitions).withColumn(
        "features", array_to_vector(rounded)
    )
