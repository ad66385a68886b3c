"""Explicit schemas for the study and delivery tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

LAYERS = ("transcriptome", "proteome", "metabolome")
SOURCES = ("subjects", *LAYERS, "annotations")
CLINICAL_MEASURES = ("age", "bmi", "sspg_level")

# An entity id is unique only within its layer; an assay is one sample in one layer.
ENTITY_KEY = ("layer", "entity_id")
ASSAY_KEY = ("layer", "sample_id")
CELL_KEY = ("layer", "sample_id", "entity_id")

# Sort keys for the order in which lines are loaded and the order in which they were exported upstream.
LOAD_ORDER = ("file_id", "line_no")
EXPORT_ORDER = ("exported_at", "file_id", "line_no")


@dataclass(frozen=True)
class Table:
    """A table definition: name, column types and upsert key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


def strings(*columns: str) -> dict[str, str]:
    """Map each of ``columns`` to the string type."""
    return dict.fromkeys(columns, "string")


SUBJECTS = Table(
    "subjects",
    {
        **strings("subject_id", "race", "sex"),
        **dict.fromkeys(CLINICAL_MEASURES, "double"),
        "insulin_status": "string",
    },
    key=("subject_id",),
)
VISITS = Table("visits", strings("visit_id", "subject_id"))
SAMPLES = Table(
    "samples", strings("sample_id", "subject_id", "visit_id"), key=("sample_id",)
)
ANNOTATIONS = Table(
    "annotations",
    strings(
        "peak_id", "metabolite_name", "kegg_id", "hmdb_id", "chemical_class", "pathway"
    ),
    key=("peak_id",),
)
LAYER_TABLES = tuple(
    Table(
        layer,
        {**strings("sample_id", "entity_id"), "abundance": "double"},
        key=("sample_id",),
    )
    for layer in LAYERS
)
STUDY_TABLES = (SUBJECTS, VISITS, SAMPLES, *LAYER_TABLES, ANNOTATIONS)

# The union of the three layer tables.
MEASUREMENTS = Table(
    "measurements", {**strings(*CELL_KEY), "abundance": "double"}, key=ASSAY_KEY
)

# The columns that queries filter on, for tables where these differ from the key.
LOOKUP_ORDER = {
    **dict.fromkeys((VISITS.name, SAMPLES.name), ("subject_id",)),
    **dict.fromkeys(LAYERS, ("entity_id", "sample_id")),
}

# Follow-up data for the stored samples: collection times and targeted assay results.
VISIT_DATES = Table(
    "visit_dates",
    {"sample_id": "string", "visited_at": "timestamp"},
    key=("sample_id",),
)
TARGETED_MEASUREMENTS = Table("targeted_measurements", MEASUREMENTS.columns)

_POSITION_COLUMNS = {"file_id": "bigint", "line_no": "bigint"}
_CONTENT_COLUMNS = {
    "line": "string",
    "exported_at": "timestamp",
    "received_at": "timestamp",
}

INPUT_FILES = Table(
    "input_files", {"file_id": "bigint", **strings("source", "file_path")}
)
SUBJECT_LINES = Table("subject_lines", {**_POSITION_COLUMNS, **_CONTENT_COLUMNS})
MATRIX_LINES = Table(
    "matrix_lines", {**_POSITION_COLUMNS, "layer": "string", **_CONTENT_COLUMNS}
)
ANNOTATION_LINES = Table("annotation_lines", {**_POSITION_COLUMNS, **_CONTENT_COLUMNS})
REJECTS = Table(
    "rejects", {"source": "string", **_POSITION_COLUMNS, **strings("reason", "raw")}
)
