"""Compute threshold-independent ranking metrics and select decision thresholds."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoscore.functions.classes import is_critical, probability
from cytoscore.functions.metrics import ratio_or_zero
from cytoscore.operators.ordering import (
    add_running_totals,
    assign_range_bucket,
    sample_for_range_bounds,
)
from cytoscore.sources.tables import create_literal_table
from cytoscore.spec import TableSpec

HISTOGRAM_BUCKETS = 4096


def compute_ranking_metrics(
    df: DataFrame, group: str, sample_df: DataFrame | None = None
) -> DataFrame:
    """Compute exact ``auc`` and ``average_precision`` per group from ``score`` and ``positive``.

    To avoid a pairwise join, rows are counted per distinct score, and running counts in descending
    score order give the number of negatives ranked below each positive. Both metrics are null if
    either class is absent. Pass ``sample_df`` to avoid sampling ``df`` for range bucket bounds.
    """
    sort_key = (-F.col("score")).alias("from_top")
    range_bucket = assign_range_bucket(
        (sample_df or sample_for_range_bounds(df)).select(group, sort_key),
        [group, "from_top"],
    )
    counts = df.groupBy(group, sort_key).agg(
        F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg")
    )
    ranked_df = add_running_totals(
        counts, [group], ["from_top"], ["pos", "neg"], range_bucket
    )
    score = -F.col("from_top")
    pos = F.col("pos")
    neg = F.col("neg")
    negatives_below = F.col("total_neg") - F.col("running_neg") + neg / 2
    precision = F.col("running_pos") / (F.col("running_pos") + F.col("running_neg"))
    n_pairs = F.sum(pos).cast("double") * F.sum(neg)
    return ranked_df.groupBy(group).agg(
        F.sum(pos).alias("n_positive"),
        F.sum(neg).alias("n_negative"),
        F.try_divide(F.sum(pos * score), F.sum(pos)).alias("positive_mean"),
        F.try_divide(F.sum(neg * score), F.sum(neg)).alias("negative_mean"),
        n_pairs.alias("pairs"),
        F.sum(pos * negatives_below).alias("pairs_won"),
        F.try_divide(F.sum(pos * negatives_below), n_pairs).alias("auc"),
        F.when(n_pairs > 0, F.sum(pos * precision) / F.sum(pos)).alias(
            "average_precision"
        ),
    )


def evaluate_ranking_quality(
    scored_df: DataFrame,
    spec: TableSpec,
    scores: Mapping[str, Column],
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Run ``compute_ranking_metrics`` per named score. Higher must mean more likely critical."""
    score_map = F.create_map(
        *[expr for kind, score in scores.items() for expr in (F.lit(kind), score)]
    )
    columns = is_critical(spec).alias("positive"), F.explode(score_map).alias(
        "model_kind", "score"
    )
    model_kinds = create_literal_table(
        scored_df.sparkSession, zip(scores), "model_kind string"
    )
    sample_scores = sample_df and sample_df.select(*columns)
    metrics_df = compute_ranking_metrics(
        scored_df.select(*columns), "model_kind", sample_scores
    )
    return model_kinds.join(F.broadcast(metrics_df), "model_kind", "left").select(
        "model_kind",
        F.zeroifnull("n_positive").alias(f"n_{spec.critical_name}"),
        F.zeroifnull("n_negative").alias(f"n_{spec.other_name}"),
        "auc",
        "average_precision",
    )


def sweep_thresholds(scored_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute the confusion matrix, recall and precision at each threshold from 1% to 99%.

    Each row is counted once, at the highest threshold it reaches. Only the aggregated counts are
    then exploded across all thresholds.
    """
    p = probability(spec.critical_name)
    # p * 100 can round across an integer boundary, so compare p directly to determine the level.
    nearest_pct = F.rint(p * 100)
    level = F.when(p >= nearest_pct / 100, nearest_pct).otherwise(nearest_pct - 1)
    level_counts = scored_df.groupBy(
        level.alias("level"), is_critical(spec).alias("critical")
    ).count()
    placeholder_df = create_literal_table(
        scored_df.sparkSession, [(0.0, False, 0)], level_counts.schema.toDDL()
    )
    is_flagged = F.col("level") >= F.col("threshold_pct")
    is_positive = F.col("critical")
    row_count = F.col("count")
    outcomes = {
        "caught": is_positive & is_flagged,
        "missed": is_positive & ~is_flagged,
        "false_alarms": ~is_positive & is_flagged,
        "cleared": ~is_positive & ~is_flagged,
    }
    confusion_df = (
        level_counts.union(placeholder_df)
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy("threshold_pct")
        .agg(
            *[
                F.sum(cond.cast("int") * row_count).alias(name)
                for name, cond in outcomes.items()
            ]
        )
    )
    true_positives = F.col("caught")
    return confusion_df.withColumns(
        {
            "recall": ratio_or_zero(true_positives, true_positives + F.col("missed")),
            "precision": ratio_or_zero(
                true_positives, true_positives + F.col("false_alarms")
            ),
        }
    )


def find_recall_thresholds(
    scored_df: DataFrame, spec: TableSpec, targets: Sequence[int]
) -> DataFrame:
    """Find the highest ``threshold`` that reaches each ``target_pct`` recall on the critical class.

    A histogram locates each threshold's bucket, so only the scores in those buckets are ranked.
    """
    sort_key = -probability(spec.critical_name)
    scores = scored_df.filter(is_critical(spec)).select(
        F.floor(sort_key * HISTOGRAM_BUCKETS).alias("bucket"),
        sort_key.alias("from_top"),
    )
    histogram = sorted(scores.groupBy("bucket").count().collect())
    offsets = list(accumulate((count for _, count in histogram), initial=0))
    target_ranks = {target: (offsets[-1] * target + 99) // 100 for target in targets}
    bucket_indices = {
        target: bisect_left(offsets, rank) - 1
        for target, rank in target_ranks.items()
        if rank
    }
    targets_df = create_literal_table(
        scored_df.sparkSession,
        [
            (target, target_ranks[target], histogram[idx].bucket, offsets[idx])
            for target, idx in bucket_indices.items()
        ],
        "target_pct int, n_needed bigint, bucket bigint, n_above bigint",
    )
    candidates_df = scores.filter(
        F.col("bucket").isin([histogram[idx].bucket for idx in bucket_indices.values()])
    )
    range_bucket = assign_range_bucket(candidates_df, candidates_df.columns)
    counts = candidates_df.groupBy(*candidates_df.columns).count()
    return (
        add_running_totals(counts, ["bucket"], ["from_top"], ["count"], range_bucket)
        .join(F.broadcast(targets_df), "bucket")  # one row per target
        .filter(
            "n_needed - n_above BETWEEN running_count - count + 1 AND running_count"
        )
        .select("target_pct", "n_needed", (-F.col("from_top")).alias("threshold"))
    )


def tune_threshold(
    scored_df: DataFrame, spec: TableSpec, targets: Sequence[int] = (90, 95, 99)
) -> DataFrame:
    """Run ``find_recall_thresholds`` on the training set and evaluate them on the test set."""
    thresholds = find_recall_thresholds(
        scored_df.filter("NOT is_test"), spec, targets
    ).collect()
    if not thresholds:
        raise ValueError(
            f"no {spec.critical_name} training rows to choose a threshold from"
        )
    p = probability(spec.critical_name)
    is_positive = is_critical(spec)
    metrics = [
        F.struct(
            F.lit(target).alias("target_pct"),
            F.lit(n_needed).cast("bigint").alias("n_needed"),
            F.lit(threshold).alias("threshold"),
            F.count_if(is_positive & (p < threshold)).alias("missed"),
            F.count_if(~is_positive & (p >= threshold)).alias("false_alarms"),
            ratio_or_zero(
                F.count_if(is_positive & (p >= threshold)), F.count_if(is_positive)
            ).alias("test_recall"),
        )
        for target, n_needed, threshold in sorted(thresholds)
    ]
    return (
        scored_df.filter("is_test")
        .agg(F.array(*metrics).alias("costs"))
        .select(F.inline("costs"))
    )
