"""Counts, ranges and previews: what a table holds before any model is fitted."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoscore.functions.classes import actual_class_name
from cytoscore.functions.features import (
    count_non_finite,
    feature_name,
    is_finite,
    quoted,
    string_array,
    unpivot_features,
)
from cytoscore.functions.formatting import display_name, round_half_even
from cytoscore.functions.metrics import zero_if_constant
from cytoscore.models.card import FeatureRange
from cytoscore.operators.keys import deduplicate_by_id
from cytoscore.operators.labeled import (
    has_known_label,
    is_valid_row,
    get_rows_at_positions,
)
from cytoscore.sources.tables import create_literal_table
from cytoscore.spec import TableSpec

# A form input moves across its range in this many steps, or by the fallback if it has no range.
INPUT_STEPS = 200
FALLBACK_STEP = 0.01

# 2^14 registers give a distinct count a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


class PreviewSpec(NamedTuple):
    """A top left corner of the table, rounded unless ``decimals`` is None."""

    name: str
    n_rows: int
    n_features: int
    decimals: int | None


SHORT_PREVIEW = PreviewSpec("short", n_rows=5, n_features=6, decimals=2)
LONG_PREVIEW = PreviewSpec("long", n_rows=15, n_features=10, decimals=None)


def compute_table_overview(
    raw: DataFrame, spec: TableSpec, patient_column: str
) -> DataFrame:
    """One row of exact counts: delivered rows, samples, usable samples, patients and features."""
    samples = raw.groupBy(spec.id_column).agg(
        F.count("*").alias("copies"),
        F.max(is_valid_row(spec)).alias("usable"),
        F.max(patient_column).alias("patient"),
    )
    return samples.agg(
        F.zeroifnull(F.sum("copies")).alias("n_rows"),
        F.count("*").alias("n_samples"),
        F.count_if("usable").alias("n_usable"),
        F.count_distinct("patient").alias("n_patients"),
        F.lit(len(spec.features)).alias("n_features"),
        string_array(spec.class_names).alias("class_names"),
    )


def compute_class_balance(
    samples: DataFrame, spec: TableSpec, group: str | None = None
) -> DataFrame:
    """Count ``n`` and percentage ``pct`` of every class, zeros included.

    With a ``group`` column there are rows for each of its values, null among them, besides the
    overall ones. ``is_overall`` tells the two kinds apart.
    """
    label = F.col(spec.label_column)
    totals = [
        F.count(label).alias("size"),
        F.array(*[F.count_if(label == code) for code in spec.labels]).alias("counts"),
    ]
    if group is None:
        groups = samples.agg(*totals)
    else:
        # An unlabelled extra row keeps the overall group in being when there are no samples.
        blank = create_literal_table(
            samples.sparkSession, [(None,)], f"{quoted(spec.label_column)} int"
        )
        padded = samples.unionByName(blank, allowMissingColumns=True)
        groups = padded.rollup(group).agg(_is_overall(group), *totals)
        groups = groups.filter("is_overall OR size > 0")
    classes = groups.select("*", F.posexplode("counts").alias(spec.label_column, "n"))
    named = {
        "class_name": actual_class_name(spec),
        "pct": F.try_divide(100 * F.col("n"), "size"),
    }
    return classes.withColumns(named).drop("size", "counts")


def approx_patient_counts(
    samples: DataFrame, spec: TableSpec, patient_column: str, group: str
) -> DataFrame:
    """Exact sample counts and estimated patient counts per class, overall and in each group.

    The overall figures are unions of the groups' sketches, so no patient counts twice.
    """
    label = spec.label_column
    sketches = samples.groupBy(group, label).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(patient_column, SKETCH_LOG_SIZE).alias("sketch"),
    )
    return sketches.groupingSets([[label], [group, label]], group, label).agg(
        _is_overall(group),
        F.sum("n").alias("n_samples"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_patients"),
    )


def summarize_features(
    rows: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Per group and feature: ``n``, ``lowest``, ``highest``, ``average``, ``std`` and ``std_pop``.

    Works on batches and streams. Statistics that the caller does not select are not computed.
    """
    values = rows.select(*by, unpivot_features(features))
    lowest, highest = F.min("value"), F.max("value")
    summary = values.groupBy(*by, "feature_no").agg(
        F.count("*").alias("n"),
        lowest.alias("lowest"),
        highest.alias("highest"),
        F.avg("value").alias("average"),
        zero_if_constant(F.stddev_samp("value"), lowest, highest).alias("std"),
        zero_if_constant(F.stddev_pop("value"), lowest, highest).alias("std_pop"),
    )
    return summary.select("*", feature_name(features))


def fill_missing_feature_rows(
    per_feature: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Give a result keyed by ``feature_no`` a named row for each feature, even if it is empty."""
    names = create_literal_table(
        per_feature.sparkSession, enumerate(features), "feature_no int, feature string"
    )
    return names.join(F.broadcast(per_feature.drop("feature")), "feature_no", "left")


def compute_feature_ranges(samples: DataFrame, spec: TableSpec) -> DataFrame:
    """Minimum, maximum and mean of every feature over the whole table."""
    summary = fill_missing_feature_rows(
        summarize_features(samples, spec.features), spec.features
    )
    return summary.select("feature", "lowest", "highest", "average")


def collect_feature_ranges(
    samples: DataFrame, spec: TableSpec
) -> dict[str, FeatureRange]:
    """``feature_ranges`` as constants, in model order."""
    summary = summarize_features(samples, spec.features)
    rows = sorted(
        summary.select("feature_no", "lowest", "highest", "average").collect()
    )
    if not rows:
        raise ValueError("there are no usable samples to take feature ranges from")
    return {spec.features[at]: FeatureRange(*figures) for at, *figures in rows}


def compute_input_domains(samples: DataFrame, spec: TableSpec) -> DataFrame:
    """Label, bounds, default and step of a form input for each feature."""
    return compute_feature_ranges(samples, spec).select(
        "feature", *build_domain_columns(spec.features)
    )


def build_domain_columns(features: Sequence[str]) -> list[Column | str]:
    """The figures of ``input_domains``, from the columns of ``feature_ranges``."""
    step = (F.col("highest") - F.col("lowest")) / INPUT_STEPS
    return [
        display_name(features),
        "lowest",
        "highest",
        F.col("average").alias("default_value"),
        F.when(step == 0, FALLBACK_STEP).otherwise(step).alias("step"),
    ]


def compute_mean_record(samples: DataFrame, spec: TableSpec) -> DataFrame:
    """The average record, as one row that is ready to score, with the count ``n``."""
    means = [f"avg({name}) AS {name}" for name in map(quoted, spec.features)]
    return samples.selectExpr("count(*) AS n", *means)


def compute_feature_quality(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per feature, the kinds of values over all distinct rows, usable or not.

    ``n_only_fault`` counts the labelled samples that this feature alone makes unusable.
    """
    one_fault = has_known_label(spec) & (count_non_finite(spec.features) == 1)
    rows = deduplicate_by_id(raw, spec.id_column).withColumn("_one_fault", one_fault)
    value = F.col("value")
    conditions = {
        "n_null": value.isNull(),
        "n_nan": F.isnan(value),
        "n_infinite": F.abs(value) == float("inf"),
        "n_finite": is_finite(value),
        "n_zero": value == 0,
        "n_only_fault": F.col("_one_fault") & ~is_finite(value),
    }
    counts = (
        rows.select("_one_fault", unpivot_features(spec.features))
        .groupBy("feature_no")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return (
        fill_missing_feature_rows(counts, spec.features)
        .select("feature", *conditions)
        .fillna(0)
    )


def preview_rows(
    rows: DataFrame, spec: TableSpec, previews: Sequence[PreviewSpec]
) -> DataFrame:
    """The first samples by id, one row per preview and cell. Copies among the rows do no harm."""
    first = get_rows_at_positions(
        rows, spec, range(max(preview.n_rows for preview in previews))
    )
    features = spec.features[: max(preview.n_features for preview in previews)]
    cells = first.select(
        "row_no",
        spec.id_column,
        actual_class_name(spec).alias("class_name"),
        unpivot_features(features),
    )
    shown = cells.select(
        "*", F.inline(F.array(*map(_build_preview_cell, previews)))
    ).filter("visible")
    return shown.select(
        "preview",
        "row_no",
        feature_name(features),
        spec.id_column,
        "class_name",
        "shown",
    )


def _build_preview_cell(preview: PreviewSpec) -> Column:
    value = F.col("value")
    visible = (F.col("row_no") < preview.n_rows) & (
        F.col("feature_no") < preview.n_features
    )
    shown = (
        value if preview.decimals is None else round_half_even(value, preview.decimals)
    )
    return F.struct(
        F.lit(preview.name).alias("preview"),
        visible.alias("visible"),
        shown.alias("shown"),
    )


def _is_overall(group: str) -> Column:
    return (F.grouping(group) == 1).alias("is_overall")
