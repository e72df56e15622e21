"""Tests for physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from cytoscore.operators.estimators import (
    ROWS_PER_PARTITION,
    held_out_for_trees,
    repartition_deterministically,
    choose_partition_count,
)
from cytoscore.operators.group_models import repartition_by_salted_group
from cytoscore.operators.labeled import build_labeled_table
from cytoscore.operators.splitting import held_out
from cytoscore.queries import evaluation, scoring, tables
from cytoscore.queries.inputs import QueryInputs
from cytoscore.sources.workspace import session_setting
from cytoscore.spec import BIOPSY_SPEC


def test_requests_are_partially_deduplicated_and_column_pruned_before_shuffle(
    spark, small_dir, final_plan
):
    plan = final_plan(QueryInputs(spark, small_dir).requests().select("request_id"))
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert (
        "ReadSchema: struct<request_id:bigint,measurements:array<double>>"
        in before_shuffle
    )


def test_class_filter_is_pushed_down(spark, small_dir, final_plan):
    plan = final_plan(tables.filter_class(spark, small_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(diagnosis,0\)", plan)


def test_linear_scoring_does_not_shuffle_features(spark, small_dir, final_plan):
    plan = final_plan(evaluation.class_report(spark, small_dir))
    after_shuffle, _ = plan.split("Exchange hashpartitioning(sample_id")
    assert "mean_radius" not in after_shuffle
    assert "Python" not in plan


def test_filter_on_forest_scores_evaluates_udf_once(spark, small_dir, final_plan):
    assert (
        final_plan(scoring.model_disagreements(spark, small_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize("query", [scoring.uncertain_cases, tables.preview_rows])
def test_top_n_queries_avoid_global_sort(spark, small_dir, final_plan, query):
    plan = final_plan(query(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_preview_pushes_down_id_upper_bound(spark, rough_dir, final_plan):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", 5000):
        with session_setting(spark, "spark.sql.debug.maxToStringFields", 500):
            plan = final_plan(tables.preview_rows(spark, rough_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(sample_id,", plan)


@pytest.mark.parametrize("query", [evaluation.ranking_quality, scoring.flag_for_review])
def test_running_totals_use_one_shuffle_one_scan_and_no_checkpoint(
    spark, rough_dir, final_plan, query
):
    plan = final_plan(query(spark, rough_dir))
    assert len(re.findall(r"- Exchange hashpartitioning\(_key", plan)) == 1
    assert plan.count("FileScan") == 1
    assert "rangepartitioning" not in plan and "ExistingRDD" not in plan


def test_tree_training_reuses_existing_id_partitioning(spark, small_dir, final_plan):
    with session_setting(spark, "spark.sql.shuffle.partitions", 5):
        with held_out_for_trees(
            QueryInputs(spark, small_dir).biopsies, BIOPSY_SPEC
        ) as split:
            after_cache, _ = final_plan(repartition_deterministically(split)).split(
                "InMemoryRelation", 1
            )
    assert not re.search("Exchange|Sort |md5", after_cache)


@pytest.mark.parametrize("n_rows", [0, 10**6, 3 * 10**7, 10**10, 10**12])
def test_training_rows_per_partition_are_bounded(n_rows):
    assert n_rows / choose_partition_count(n_rows) <= ROWS_PER_PARTITION


def test_salting_spreads_skewed_lab_and_limits_labs_per_partition(spark, medium_dir):
    lab_col = F.expr("if(sample_id % 3 = 0, 0, 1 + sample_id % 40)")
    with held_out(
        QueryInputs(spark, medium_dir).samples().withColumn("lab", lab_col), BIOPSY_SPEC
    ) as split:
        lab_sizes = dict(split.train.groupBy("lab").count().collect())
        salted_df = repartition_by_salted_group(split, "lab", lab_sizes, piece_rows=200)
        lab_partitions = (
            salted_df.select("lab", F.spark_partition_id().alias("task"))
            .distinct()
            .toPandas()
        )
    assert lab_partitions.groupby("task").size().max() <= 6
    assert len(lab_partitions.query("lab == 0")) >= 5
