"""The declared schemas of the input tables.

Feeds use at-least-once delivery: rows with the same id are duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from cytoscore.functions.features import quoted
from cytoscore.spec import MEAN_MEASUREMENTS, MEASUREMENTS


@dataclass(frozen=True)
class TableSchema:
    """Column types by name. Optional columns read as null from files that lack them."""

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        columns = {**self.required, **self.optional}
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in columns.items()
        )


BIOPSIES = TableSchema(
    "biopsies",
    required={
        "sample_id": "bigint",
        "diagnosis": "int",
        **dict.fromkeys(MEASUREMENTS, "double"),
    },
    optional={
        "patient_id": "bigint",
        "lab_id": "bigint",
        "taken_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "remark": "string",
    },
)

STAIN_ASSAYS = TableSchema(
    "stain_assays",
    required={
        "assay_id": "bigint",
        "grade": "int",
        "stain_uptake": "double",
        "optical_density": "double",
        "clump_index": "double",
        "hue_shift": "double",
        "dividing_cells": "int",
        "slice_microns": "float",
        "magnification": "int",
    },
)

SCORE_REQUESTS = TableSchema(
    "score_requests",
    required={"request_id": "bigint", "measurements": "array<double>"},
    optional={
        "lab_id": "bigint",
        "requested_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)

CONFIRMATIONS = TableSchema(
    "confirmations",
    required={
        "confirmation_id": "bigint",
        "request_id": "bigint",
        "confirmed_at": "timestamp_ntz",
        "diagnosis": "int",
    },
    optional={"received_at": "timestamp_ntz"},
)

NAMED_RECORDS = TableSchema(
    "named_records",
    required={
        "record_id": "bigint",
        "readings": "array<struct<feature:string,reading:double>>",
    },
    optional={"received_at": "timestamp_ntz"},
)

FORM_ENTRIES = TableSchema(
    "form_entries",
    required={"entry_id": "bigint", **dict.fromkeys(MEAN_MEASUREMENTS, "double")},
    optional={
        "lab_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)

SCENARIO_EDITS = TableSchema(
    "scenario_edits",
    required={
        "edit_id": "bigint",
        "scenario_id": "bigint",
        "edited_at": "timestamp_ntz",
        "feature": "string",
        "reading": "double",
    },
    optional={"received_at": "timestamp_ntz"},
)

AUDIT_PICKS = TableSchema(
    "audit_picks",
    required={"sample_id": "bigint"},
    optional={"picked_at": "timestamp_ntz"},
)

LABS = TableSchema("labs", required={"lab_id": "bigint", "lab_name": "string"})

SAVED_LINEAR = TableSchema(
    "saved_linear",
    required={
        "feature_no": "int",
        "feature": "string",
        "center": "double",
        "spread": "double",
        "weight": "double",
        "intercept": "double",
    },
)

SAVED_FOREST = TableSchema(
    "saved_forest",
    required={
        "node_id": "bigint",
        "tree_no": "int",
        "node_depth": "int",
        "feature_no": "int",
        "threshold": "double",
        "left_id": "bigint",
        "right_id": "bigint",
        "malignant_share": "double",
    },
)
