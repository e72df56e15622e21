import numpy as np
from pyspark.sql import functions as F

from cytoscore.functions import classes, features, metrics
from cytoscore.sources.tables import create_literal_table
from cytoscore.spec import DIAGNOSES
from tests.tables import INF, NAN


def evaluate(spark, column_fn, values, data_type="double"):
    df = create_literal_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def test_finite_checks_reject_null_nan_and_infinity(spark):
    values = [0.0, -1e308, None, NAN, INF, -INF]
    expected = [True, True, False, False, False, False]
    assert evaluate(spark, features.is_finite, values) == expected
    assert evaluate(spark, lambda _: features.all_finite(["x"]), values) == expected
    arrays = [[1.0, value, 2.0] for value in values]
    assert (
        evaluate(spark, features.all_elements_finite, arrays, "array<double>")
        == expected
    )


def test_array_literals_round_trip_through_spark(spark):
    numbers = [0.1 + 0.2, -5e-324, 1e308]
    strings = ["it's", "back\\slash", "é\n", "${env:HOME}"]
    assert evaluate(spark, lambda _: features.double_array(numbers), [0.0]) == [numbers]
    assert evaluate(spark, lambda _: features.string_array(strings), [0.0]) == [strings]


def test_unknown_labels_decode_to_null(spark):
    codes = [0, 1, -1, 2, None]
    names = evaluate(spark, lambda x: classes.decode_labels(x, DIAGNOSES), codes, "int")
    assert names == ["malignant", "benign", None, None, None]


def test_overfit_verdict_warns_at_five_percentage_point_gap(spark):
    verdicts = evaluate(spark, metrics.overfit_verdict, [-0.1, 0.049, 0.05, None])
    assert verdicts == ["healthy", "healthy", "warning", None]
