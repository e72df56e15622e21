"""Score tables and select records for manual review."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoscore.functions.classes import (
    actual_class_name,
    needs_review,
    outcome,
    probability,
    probability_name,
)
from cytoscore.kernels.trees import SCORE_DECIMALS
from cytoscore.models.classifier import Classifier
from cytoscore.operators.keys import deduplicate_by_id, filter_by_ids
from cytoscore.operators.labeled import select_valid_rows
from cytoscore.operators.ordering import (
    get_top_n_rows,
    add_row_numbers,
    assign_range_bucket,
)
from cytoscore.operators.records import bad_features
from cytoscore.spec import TableSpec


def score_records(records: DataFrame, model: Classifier, id_column: str) -> DataFrame:
    """Score records and deduplicate them by ID.

    Scoring runs first, so only the columns used downstream are shuffled, rather than every
    feature.
    """
    return deduplicate_by_id(model.score(records), id_column)


def score_or_reject(
    validated_df: DataFrame,
    model: Classifier,
    id_column: str,
    columns: Sequence[Column | str],
) -> DataFrame:
    """Score validated records, returning one row per ID with its ``fault`` and the given columns.

    Invalid records also pass through the model, so the input is read once and only the selected
    columns reach the shuffle or streaming state. Use ``split_scores_and_rejects`` on the result.
    """
    scored_df = model.score(validated_df).select(
        id_column, "fault", bad_features(model.features), *columns
    )
    return deduplicate_by_id(scored_df, id_column)


def split_scores_and_rejects(results_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split results into valid scores and rejected records (ID, ``status``, ``bad_features``)."""
    reject_columns = (
        results_df.columns[0],
        F.col("fault").alias("status"),
        "bad_features",
    )
    valid_df = results_df.filter("fault IS NULL").drop("fault", "bad_features")
    return valid_df, results_df.filter("fault IS NOT NULL").select(*reject_columns)


def score_models_wide(
    records: DataFrame, models: Mapping[str, Classifier]
) -> DataFrame:
    """Score all models in one pass, adding a struct column of scores named after each model."""
    for name, model in models.items():
        scored_df = model.score(records)
        score_columns = [
            column for column in scored_df.columns if column not in records.columns
        ]
        records = scored_df.withColumn(name, F.struct(*score_columns)).drop(
            *score_columns
        )
    return records


def score_models_long(
    records: DataFrame, models: Mapping[str, Classifier]
) -> DataFrame:
    """Score all models in one pass, returning one row per record and ``model_kind``."""
    class_names = next(iter(models.values())).class_names
    fields = [
        *map(probability_name, class_names),
        "prediction",
        "predicted",
        "confidence",
    ]
    model_structs = [
        F.struct(
            F.lit(name).alias("model_kind"),
            *[F.col(name)[field].alias(field) for field in fields],
        )
        for name in models
    ]
    wide_df = score_models_wide(records, models)
    return wide_df.select("*", F.inline(F.array(*model_structs))).drop(*models)


def count_score_changes(
    records: DataFrame,
    spec: TableSpec,
    old_model: Classifier,
    new_model: Classifier,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Return one row counting the records whose class or probability differs between two models."""
    p = probability_name(spec.critical_name)
    old, new = F.col("_old"), F.col("_new")
    has_changed = (old.prediction != new.prediction) | (
        F.abs(old[p] - new[p]) > tolerance
    )
    return score_models_wide(records, {"_old": old_model, "_new": new_model}).agg(
        F.count("*").alias("n_scored"),
        F.count_if(has_changed).alias("n_changed"),
        F.avg(new[p]).alias(f"mean_{p}"),
    )


def audit_predictions(
    raw_df: DataFrame, spec: TableSpec, model: Classifier, ids_df: DataFrame
) -> DataFrame:
    """Score the valid samples whose ID is in ``ids_df`` and mark each as correct or wrong."""
    audit_df = filter_by_ids(
        model.score(select_valid_rows(raw_df, spec)), ids_df, spec.id_column
    )
    return audit_df.withColumns(
        {"actual": actual_class_name(spec), "outcome": outcome(spec)}
    )


def flag_for_review(
    scored_df: DataFrame,
    spec: TableSpec,
    queue_column: str,
    tie_breakers: Sequence[str],
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Return records predicted as critical, with a ``queue_place`` by descending probability.

    The last ``tie_breakers`` column must be unique. Large queues are numbered across many tasks,
    even if all scores are tied. Pass a scored ``sample_df`` to avoid sampling for bucket bounds.
    """
    p = probability(spec.critical_name)
    order = ["_calm", *tie_breakers, "_p"]

    def select_flagged(df: DataFrame) -> DataFrame:
        sort_key = (-F.rint(p * 10**SCORE_DECIMALS)).alias("_calm")
        critical_df = df.filter(needs_review(spec.critical_label))
        return critical_df.select(queue_column, *tie_breakers, p.alias("_p"), sort_key)

    range_bucket = sample_df and assign_range_bucket(
        select_flagged(sample_df), [queue_column, *order]
    )
    ranked_df = add_row_numbers(
        select_flagged(scored_df), [queue_column], order, "queue_place", range_bucket
    )
    return ranked_df.drop("_calm").withColumnRenamed(
        "_p", probability_name(spec.critical_name)
    )


def find_uncertain_cases(
    scored_df: DataFrame, id_column: str, n: int = 100
) -> DataFrame:
    """Return the ``n`` records closest to a linear decision boundary, with a 1-based ``place``."""
    return get_top_n_rows(scored_df, [F.abs("margin"), id_column], n, "place")


def find_model_disagreements(
    records: DataFrame,
    spec: TableSpec,
    models: Mapping[str, Classifier],
    id_column: str,
) -> DataFrame:
    """Return records where models disagree, with each model's class and critical probability."""
    predictions = [F.col(name)["prediction"] for name in models]
    disagreements_df = score_models_wide(records, models).filter(
        F.least(*predictions) != F.greatest(*predictions)
    )
    return disagreements_df.select(
        id_column,
        *[F.col(name)["predicted"].alias(f"{name}_class") for name in models],
        *[
            F.col(name)[probability_name(spec.critical_name)].alias(f"{name}_p")
            for name in models
        ],
    )
