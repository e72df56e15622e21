import numpy as np
import pyarrow as pa
import pytest

from cytoscore.kernels.comoments import compute_pair_sums
from cytoscore.operators import profiling
from tests.compare import assert_same_rows
from tests.tables import TOY_SPEC, make_toy_table

X, SIZE = TOY_SPEC.features


def test_constant_feature_uses_fallback_step(spark):
    df = make_toy_table(spark, [(0, 0.0, 3.0), (1, 4.0, 3.0)])
    steps_df = profiling.compute_input_domains(df, TOY_SPEC).select("feature", "step")
    assert_same_rows(steps_df, [(X, 0.02), (SIZE, 0.01)])


def test_pair_sums_aggregate_across_batches():
    a, b = np.random.default_rng(5).normal(size=(2, 100)).cumsum(axis=1)
    (pair_sums,) = compute_pair_sums(
        iter(pa.table({"a": a, "b": b}).to_batches(max_chunksize=17))
    )
    assert pair_sums["sum_ab"][0].as_py() == pytest.approx(np.cov(a, b)[0, 1] * 99)
