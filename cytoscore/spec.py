"""Labelled table specifications and the settings shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

# The ten cell properties. Each is reported as a mean, a standard error and a worst value.
CELL_PROPERTIES = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
MEAN_MEASUREMENTS = tuple(f"mean_{name}" for name in CELL_PROPERTIES)
ERROR_MEASUREMENTS = tuple(f"{name}_error" for name in CELL_PROPERTIES)
WORST_MEASUREMENTS = tuple(f"worst_{name}" for name in CELL_PROPERTIES)
MEASUREMENTS = MEAN_MEASUREMENTS + ERROR_MEASUREMENTS + WORST_MEASUREMENTS

# Class names in the order of their label codes.
DIAGNOSES = ("malignant", "benign")


@dataclass(frozen=True)
class TableSpec:
    """The id column, label column and ordered feature columns of a labelled table.

    Labels are zero-based indices into ``class_names``. ``critical_label`` is the positive class
    used for recall, false negatives and follow-up flags.
    """

    id_column: str
    label_column: str
    features: tuple[str, ...]
    class_names: tuple[str, ...]
    critical_label: int = 0

    def __post_init__(self) -> None:
        if not self.features or len(set(self.features)) < len(self.features):
            raise ValueError("features must be a non-empty list of different names")
        if len(self.class_names) < 2 or len(set(self.class_names)) < len(
            self.class_names
        ):
            raise ValueError("class_names must hold at least two different names")
        if self.critical_label not in self.labels:
            raise ValueError(f"critical_label must be one of {self.labels}")

    @property
    def labels(self) -> list[int]:
        return list(range(len(self.class_names)))

    @property
    def critical_name(self) -> str:
        return self.class_names[self.critical_label]

    @property
    def other_name(self) -> str:
        """The name of the negative (non-critical) class in binary classification."""
        self.require_two_classes()
        return self.class_names[1 - self.critical_label]

    def require_two_classes(self) -> None:
        if len(self.class_names) != 2:
            raise ValueError(
                f"this operation needs two classes, not {list(self.class_names)}"
            )

    def label_of(self, name_or_code: str | int) -> int:
        """Resolve a class name or code to its label code."""
        if name_or_code in self.class_names:
            return self.class_names.index(name_or_code)
        if name_or_code in self.labels:
            return int(name_or_code)
        raise ValueError(
            f"unknown class {name_or_code!r}; classes are {list(self.class_names)}"
        )

    def with_features(self, features: Sequence[str]) -> TableSpec:
        """Return a copy of this spec restricted to ``features``, in the given order."""
        unknown = [name for name in features if name not in self.features]
        if unknown:
            raise ValueError(f"unknown features: {unknown}")
        return replace(self, features=tuple(features))

    def with_first_features(self, count: int) -> TableSpec:
        return self.with_features(self.features[:count])


@dataclass(frozen=True)
class Settings:
    """Seed, split sizes and hyperparameters. The same settings and data give the same results."""

    seed: int = 42
    test_fraction: float = 0.2
    folds: int = 5
    inverse_penalty: float = 1.0
    forest_trees: int = 200
    forest_depth: int = 6
    boosting_trees: int = 15
    boosting_depth: int = 5
    boosting_rate: float = 0.3
    tree_bins: int = 32
    compact_features: int = 10

    def __post_init__(self) -> None:
        if not 0 < self.test_fraction < 1:
            raise ValueError("test_fraction must lie strictly between 0 and 1")
        if self.folds < 2:
            raise ValueError("folds must be at least 2")
        if self.inverse_penalty <= 0:
            raise ValueError("inverse_penalty must be positive")


DEFAULT_SETTINGS = Settings()

BIOPSY_SPEC = TableSpec("sample_id", "diagnosis", MEASUREMENTS, DIAGNOSES)

# The biopsy spec restricted to the features on the scoring form.
FORM_SPEC = BIOPSY_SPEC.with_features(MEAN_MEASUREMENTS)

ASSAY_SPEC = TableSpec(
    id_column="assay_id",
    label_column="grade",
    features=(
        "stain_uptake",
        "optical_density",
        "clump_index",
        "hue_shift",
        "dividing_cells",
        "slice_microns",
        "magnification",
    ),
    class_names=("low", "middle", "high"),
    critical_label=2,
)
