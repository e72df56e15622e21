"""Results must not change when cached blocks and shuffle files are lost mid-job."""

import pytest

from cytoscore.operators.estimators import fit_forest
from cytoscore.operators.ordering import add_row_numbers
from cytoscore.operators.splitting import held_out, held_out_with_folds
from cytoscore.queries.inputs import QueryInputs
from cytoscore.sources.workspace import cached, checkpoint_rows
from cytoscore.spec import BIOPSY_SPEC
from tests.compare import assert_same_rows
from tests.faults import simulate_executor_loss
from tests.tables import SMALL_FOREST_SETTINGS


@pytest.fixture
def samples(spark, rough_dir):
    return QueryInputs(spark, rough_dir).samples()


def test_executor_loss_recomputes_cache_but_not_checkpoint(spark):
    timestamp_df = (
        spark.range(1)
        .selectExpr("reflect('java.lang.System', 'nanoTime')")
        .repartition(2)
    )
    checkpointed_df = checkpoint_rows(timestamp_df)
    with cached(timestamp_df):
        before = timestamp_df.collect(), checkpointed_df.collect()
        assert timestamp_df.collect() == before[0]
        simulate_executor_loss(spark)
        assert timestamp_df.collect() != before[0]
        assert checkpointed_df.collect() == before[1]


def test_recomputed_partitions_produce_the_same_forest(spark, samples):
    with held_out(samples, BIOPSY_SPEC, SMALL_FOREST_SETTINGS) as split:
        expected_importances = fit_forest(split).importances()
        simulate_executor_loss(spark)
        assert fit_forest(split).importances() == expected_importances


def test_row_numbers_are_stable_after_executor_loss(spark, many_tasks):
    numbered_df = add_row_numbers(spark.range(5000).repartition(3), [], ["id"], "place")
    numbered_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(numbered_df, [(i, i + 1) for i in range(5000)])
