import pytest

from cytoscore.spec import BIOPSY_SPEC, FORM_SPEC, MEASUREMENTS, Settings, TableSpec


def test_measurements_are_ordered_mean_error_worst():
    assert MEASUREMENTS[::10] == ("mean_radius", "radius_error", "worst_radius")
    assert BIOPSY_SPEC.with_first_features(10) == FORM_SPEC


def test_label_of_accepts_class_name_or_code():
    assert BIOPSY_SPEC.label_of("benign") == BIOPSY_SPEC.label_of(1) == 1
    with pytest.raises(ValueError, match="unknown class"):
        BIOPSY_SPEC.label_of("Benign")


@pytest.mark.parametrize(
    "build",
    [
        lambda: TableSpec("id", "label", (), ("a", "b")),
        lambda: TableSpec("id", "label", ("x", "x"), ("a", "b")),
        lambda: TableSpec("id", "label", ("x",), ("a",)),
        lambda: TableSpec("id", "label", ("x",), ("a", "b"), critical_label=2),
        lambda: BIOPSY_SPEC.with_features(["shoe_size"]),
        lambda: Settings(test_fraction=1.0),
        lambda: Settings(folds=1),
        lambda: Settings(inverse_penalty=0.0),
    ],
)
def test_invalid_specs_and_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()
