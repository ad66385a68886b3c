"""Amounts, levels and profiles: the inputs to most analyses.

A sample may be run many times, so an *amount* is the mean of the finite, non-negative abundances
for one layer, sample and entity, and its *level* is ``log2(1 + amount)``. An entity is *common* if
it occurs in at least half of its layer's samples. A *profile* is a vector over the common entities.
Analyses take amounts or levels as a DataFrame, so one materialized or normalised table can be reused.

A sample has at most one amount per entity regardless of its number of runs, so per-sample groups are
usually small; ``assay_grouping`` detects oversized ones. Groups by entity, subject or layer grow with
the study and are never shuffled to a single task without a size check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.functions.numbers import is_finite, log_level
from assaylake.operators.regroup import (
    explode_lists,
    collect_lists_per_batch,
    regroup,
    repartition_by_size,
)
from assaylake.operators.reshape import union_all
from assaylake.operators.skew import Grouping, fits_broadcast, lookup
from assaylake.operators.vectors import assemble_vectors
from assaylake.schema import ASSAY_KEY, CELL_KEY, ENTITY_KEY, LAYERS
from assaylake.workspace import is_materialized, materialize

SERIES_KEYS = ("layer", "subject_id", "entity_id")


def filter_valid_measurements(measurements: DataFrame) -> DataFrame:
    """Return the measurements with a finite, non-negative abundance."""
    return measurements.where(is_finite("abundance") & (F.col("abundance") >= 0))


def filter_layers(df: DataFrame, *layers: str) -> DataFrame:
    """Return the rows in the given layers."""
    return df.where(F.col("layer").isin(*layers))


def compute_amounts(measurements: DataFrame, stored: bool = False) -> DataFrame:
    """Compute one ``amount`` per layer, sample and entity, using map-side aggregation for skewed samples.

    If ``stored`` is true, the result is materialized eagerly, clustered by sample. This suits analyses that
    read it repeatedly or by sample: the table is smaller, and its cells can be shuffled as lists.
    """
    return _aggregate_by_cell(measurements, F.avg("abundance").alias("amount"), stored)


def compute_levels(measurements: DataFrame, stored: bool = False) -> DataFrame:
    """Compute one ``level`` per layer, sample and entity. See ``compute_amounts`` for ``stored``."""
    return _aggregate_by_cell(
        measurements, log_level(F.avg("abundance")).alias("level"), stored
    )


def assay_grouping(df: DataFrame) -> Grouping:
    """Build the grouping of amounts by layer and sample. ``df`` may hold amounts or their source measurements.

    Spark samples the cells before aggregating them, so this does not compute lazy amounts in full.
    """
    return Grouping.measure(df, ASSAY_KEY, distinct=["entity_id"])


def samples_with_subjects(samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """Inner join samples to subjects on ``subject_id``."""
    return lookup(samples, subjects, ["subject_id"])


def measurements_with_samples(measurements: DataFrame, samples: DataFrame) -> DataFrame:
    """Inner join measurements to samples on ``sample_id``."""
    return lookup(measurements, samples, ["sample_id"])


def partition_by_subject(
    cells: DataFrame, sample_subjects: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Join materialized cells to ``sample_subjects`` on ``sample_id`` and ``regroup`` them by ``subject_id``."""
    list_columns = [name for name in cells.columns if name not in ASSAY_KEY]
    light, heavy = partition_lists_by_subject(cells, sample_subjects)
    return (
        explode_lists(light.sortWithinPartitions("subject_id", "layer"), list_columns),
        heavy,
    )


def partition_lists_by_subject(
    cells: DataFrame, sample_subjects: DataFrame, least_cells: int = 0
) -> tuple[DataFrame, DataFrame | None]:
    """Partition like ``partition_by_subject``, but leave the cells of non-skewed subjects packed in lists.

    Each sample is sized as at least ``least_cells`` cells, to allow for vectors with missing values filled in.
    """
    sample_sizes = cells.groupBy("sample_id").agg(
        F.greatest(F.count("*"), F.lit(least_cells)).alias("count")
    )
    sized_samples = materialize(sample_subjects.join(sample_sizes, "sample_id"))
    grouping = Grouping.weigh(
        sized_samples,
        ["subject_id"],
        F.col("count"),
        settings.get_rows_per_partition(cells.sparkSession),
    )
    light_samples = sized_samples.drop("count")
    heavy_cells = None
    if grouping.heavy is not None:
        light_samples, heavy_samples = grouping.split(light_samples)
        heavy_cells = lookup(cells, heavy_samples, ["sample_id"])
    light_lists = lookup(
        collect_lists_per_batch(cells, ASSAY_KEY), light_samples, ["sample_id"]
    )
    return (
        repartition_by_size(
            light_lists,
            ["subject_id"],
            sized_samples.agg(F.sum("count")).first()[0] or 0,
        ),
        heavy_cells,
    )


def aggregate_by_subject(
    levels: DataFrame,
    sample_subjects: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Join materialized levels to ``sample_subjects`` and aggregate by ``keys``, which must include ``subject_id``."""
    parts = partition_by_subject(levels.select(*CELL_KEY, "level"), sample_subjects)
    return union_all(
        part.groupBy(*keys).agg(*aggregates) for part in parts if part is not None
    )


def subject_values(
    levels: DataFrame, samples: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Return each subject's mean level per entity as ``value``, with the columns of ``subjects``.

    Subjects, not samples, are the independent units, so each counts once regardless of the number of visits.
    """
    sample_subjects = samples_with_subjects(
        samples.select("sample_id", "subject_id"), subjects
    )
    keys = [*ENTITY_KEY, *subjects.columns]
    value = F.avg("level").alias("value")
    if is_materialized(levels):
        return aggregate_by_subject(levels, sample_subjects, keys, value)
    if fits_broadcast(samples.select("sample_id")):
        # Spark pushes this semi join below the lazy levels aggregate, so other samples are never aggregated or shuffled.
        levels = levels.join(
            F.broadcast(sample_subjects.select("sample_id")), "sample_id", "left_semi"
        )
    return levels.join(sample_subjects, "sample_id").groupBy(*keys).agg(value)


def with_layer_sizes(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``n_layer_samples``, the number of distinct samples in ``cells`` for each row's layer."""
    layer_sizes = cells.groupBy("layer").agg(
        F.count_distinct("sample_id").alias("n_layer_samples")
    )
    return df.join(F.broadcast(layer_sizes), "layer")


def cell_counts(cells: DataFrame) -> DataFrame:
    """Materialize one row per entity with its ``n_samples``, plus one per layer and sample with a null count.

    The result needs only one scan and can replace ``cells`` wherever only counts are required.
    """
    ids = cells.unpivot("layer", ["sample_id", "entity_id"], "kind", "id")
    is_entity = F.col("kind") == "entity_id"
    counts = ids.groupBy("layer", "kind", "id").agg(
        F.when(is_entity, F.count("*")).alias("n_samples")
    )
    sample_id = F.when(~is_entity, F.col("id"))
    entity_id = F.when(is_entity, F.col("id"))
    return materialize(
        counts.select(
            "layer",
            sample_id.alias("sample_id"),
            entity_id.alias("entity_id"),
            "n_samples",
        )
    )


def common_entities(
    cells: DataFrame,
    *aggregates: Column,
    prevalence: float = 0.5,
    counted: bool = False,
) -> DataFrame:
    """Return the entities present in at least a ``prevalence`` fraction of the samples measured in their layer.

    ``cells`` holds amounts or levels and is scanned twice. The result includes ``n_samples``,
    ``n_layer_samples`` and the given aggregates per entity. If ``counted`` is true, ``cells`` must be
    the output of ``cell_counts`` and ``aggregates`` is ignored.
    """
    if counted:
        entities = cells.where(F.isnotnull("n_samples")).select(
            *ENTITY_KEY, "n_samples"
        )
    else:
        entities = cells.groupBy(*ENTITY_KEY).agg(
            F.count("*").alias("n_samples"), *aggregates
        )
    return with_layer_sizes(entities, cells).where(
        F.col("n_samples") >= prevalence * F.col("n_layer_samples")
    )


@dataclass(frozen=True)
class Panel:
    """Common entities as the columns of a feature matrix, indexed by ``position`` within each layer.

    The number of common entities in a layer is bounded by its mean entity count per sample divided by
    the prevalence, so a panel vector is about the size of one sample.
    """

    entities: DataFrame
    widths: Mapping[str, int]

    @classmethod
    def of(cls, entities: DataFrame) -> Panel:
        """Build a panel by indexing the entities in ID order, preserving their other columns."""
        position = F.row_number().over(Window.partitionBy("layer").orderBy("entity_id"))
        indexed = materialize(entities.withColumn("position", position))
        widths = dict(indexed.groupBy("layer").count().collect())
        return cls(indexed, {layer: widths.get(layer, 0) for layer in sorted(LAYERS)})

    @classmethod
    def of_levels(cls, levels: DataFrame) -> Panel:
        """Build a panel of the common entities, each with its ``mean_level``."""
        return cls.of(common_entities(levels, F.avg("level").alias("mean_level")))

    @property
    def total_width(self) -> int:
        return sum(self.widths.values())

    @property
    def across_layers(self) -> DataFrame:
        """The entities with ``position`` offset to form a global index across the sorted layers."""
        offsets = dict(zip(self.widths, accumulate(self.widths.values(), initial=0)))
        return self.entities.withColumn(
            "position", F.col("position") + lookup_by_layer(offsets)
        )

    def pack_by_layer(
        self, cells: DataFrame, value: Column, colocated: bool = False
    ) -> DataFrame:
        """Assemble a vector for each layer and sample in ``cells``, including those with no common entities."""
        return assemble_vectors(
            lookup(cells, self.entities, ENTITY_KEY, "left"),
            ASSAY_KEY,
            value,
            lookup_by_layer(self.widths),
            colocated,
        )

    def pack_across_layers(
        self, cells: DataFrame, keys: Sequence[str], value: Column
    ) -> DataFrame:
        """Assemble a vector spanning all three layers for each key in ``cells``."""
        indexed = lookup(cells, self.across_layers, ENTITY_KEY, "left")
        return assemble_vectors(indexed, keys, value, F.lit(self.total_width))

    def subject_means(
        self, levels: DataFrame, sample_subjects: DataFrame
    ) -> list[DataFrame]:
        """Compute the mean level as ``value`` per ``subject_id`` and global ``position``; null for non-panel entities.

        The first DataFrame is partitioned by subject. A second holds any subjects too large for one partition.
        """
        indexed = lookup(
            levels,
            self.across_layers.select(*ENTITY_KEY, "position"),
            ENTITY_KEY,
            "left",
        )
        cells = indexed.select(
            *ASSAY_KEY,
            "position",
            F.when(F.isnotnull("position"), F.col("level")).alias("level"),
        )
        parts = [
            part
            for part in partition_by_subject(
                cells, sample_subjects.select("sample_id", "subject_id")
            )
            if part is not None
        ]
        return [
            part.groupBy("subject_id", "position").agg(F.avg("level").alias("value"))
            for part in parts
        ]

    def unpack(
        self, vectors: DataFrame, column: Column | str, output_column: str
    ) -> DataFrame:
        """Explode per-layer vectors into ``output_column``, one row per element, and join the entity columns."""
        exploded = vectors.select(
            *ASSAY_KEY, F.posexplode(column).alias("index", output_column)
        )
        return lookup(
            exploded.withColumn("position", F.col("index") + 1),
            self.entities,
            ["layer", "position"],
        )


def centered_level() -> Column:
    """Return the level minus its entity's mean level."""
    return F.col("level") - F.col("mean_level")


def sample_profiles(levels: DataFrame) -> tuple[DataFrame, Panel]:
    """Return mean-centred level vectors per layer and sample (null where missing), along with their panel."""
    levels = materialize(levels)
    panel = Panel.of_levels(levels)
    return panel.pack_by_layer(levels, centered_level()), panel


def lookup_by_layer(values: Mapping[str, object]) -> Column:
    """Look up each row's ``layer`` in ``values``."""
    return F.create_map(*map(F.lit, chain.from_iterable(values.items())))[
        F.col("layer")
    ]


def _aggregate_by_cell(
    measurements: DataFrame, aggregate: Column, stored: bool
) -> DataFrame:
    runs = filter_valid_measurements(measurements).select(*CELL_KEY, "abundance")
    if not stored:
        return runs.groupBy(*CELL_KEY).agg(aggregate)
    parts = regroup(runs, ["sample_id"], ["entity_id", "abundance"])
    return materialize(
        union_all(
            part.groupBy(*CELL_KEY).agg(aggregate) for part in parts if part is not None
        )
    )
