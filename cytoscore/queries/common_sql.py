"""DuckDB common table expressions (CTEs) shared by the queries' SQL statements."""

from __future__ import annotations

from collections.abc import Sequence

from cytoscore.spec import MEAN_MEASUREMENTS, MEASUREMENTS

ALL_COLUMNS = ", ".join(MEASUREMENTS)
MEAN_COLUMNS = ", ".join(MEAN_MEASUREMENTS)
CLASS_NAME = "CASE diagnosis WHEN 0 THEN 'malignant' WHEN 1 THEN 'benign' END"


def all_finite(columns: Sequence[str]) -> str:
    return (
        "("
        + " AND ".join(f"coalesce(isfinite({name}), false)" for name in columns)
        + ")"
    )


def build_linear_scores_cte(source: str, key: str) -> str:
    """Build the ``linear`` CTE, which scores the rows of ``source`` from their feature list ``v``."""
    return f"""
    margins AS (
        SELECT {key}, any_value(intercept)
            + sum(weight * (v[feature_no + 1] - center) / spread ORDER BY feature_no) AS margin
        FROM (SELECT {key}, v, unnest(range(len(v))) AS feature_no FROM {source})
        JOIN saved_linear USING (feature_no) GROUP BY {key}),
    linear AS (
        SELECT *, 1 / (1 + exp(margin)) AS p_malignant, 1 / (1 + exp(-margin)) AS p_benign,
            if(margin <= 0, 'malignant', 'benign') AS predicted,
            1 / (1 + exp(-abs(margin))) AS confidence
        FROM {source} JOIN margins USING ({key}))"""


def build_forest_scores_cte(source: str, key: str) -> str:
    """Build the ``forest`` CTE, scoring ``source`` with the saved forest. Needs WITH RECURSIVE."""
    return f"""
    walks AS (
        SELECT {key} AS walker,
            unnest((SELECT list(node_id) FROM saved_forest WHERE node_depth = 0)) AS node_id
        FROM {source}
        UNION ALL
        SELECT walker, if(v[feature_no + 1] <= threshold, left_id, right_id)
        FROM walks JOIN saved_forest USING (node_id) JOIN {source} ON {key} = walker
        WHERE feature_no >= 0),
    leaves AS (
        SELECT walker AS {key}, avg(malignant_share) AS p_malignant
        FROM walks JOIN saved_forest USING (node_id) WHERE feature_no < 0 GROUP BY walker),
    forest AS (
        SELECT *, if(p_malignant >= 0.5, 'malignant', 'benign') AS predicted,
            greatest(p_malignant, 1 - p_malignant) AS confidence
        FROM {source} JOIN leaves USING ({key}))"""


FEATURES = f"""
    features AS (
        SELECT unnest(range({len(MEASUREMENTS)})) AS feature_no,
            unnest({list(MEASUREMENTS)}) AS feature)"""

CLASS_PAIRS = """
    class_pairs(actual, predicted) AS (VALUES
        ('malignant', 'malignant'), ('malignant', 'benign'),
        ('benign', 'malignant'), ('benign', 'benign'))"""

SAMPLES = f"""
    samples AS (
        SELECT DISTINCT *, {CLASS_NAME} AS class_name, [{ALL_COLUMNS}] AS v
        FROM biopsies WHERE diagnosis IN (0, 1) AND {all_finite(MEASUREMENTS)})"""

# One row per sample and feature, plus per-feature summary statistics over all samples.
SAMPLE_VALUES = f"""{SAMPLES}, {FEATURES},
    sample_values AS (
        SELECT * FROM (
            SELECT sample_id, lab_id, diagnosis, class_name, unnest(v) AS x,
                unnest(range(len(v))) AS feature_no
            FROM samples)
        JOIN features USING (feature_no)),
    ranges AS (
        SELECT feature_no, feature, min(x) AS lowest, max(x) AS highest, avg(x) AS average,
            if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
        FROM features LEFT JOIN sample_values USING (feature_no, feature) GROUP BY ALL)"""

# Must follow SAMPLES in the WITH clause.
SPLIT = """
    class_sizes AS (
        SELECT diagnosis, count(*) AS size, sum(count(*)) OVER () AS total,
            (sum(count(*)) OVER () + 4) // 5 AS places
        FROM samples GROUP BY diagnosis),
    quotas AS (
        SELECT diagnosis, size * places // total + (
            row_number() OVER (ORDER BY size * places % total DESC, diagnosis)
            <= places - sum(size * places // total) OVER ())::INT AS quota
        FROM class_sizes),
    split AS (
        SELECT *, md5('42:' || sample_id) AS draw, row_number() OVER (
            PARTITION BY diagnosis ORDER BY md5('42:' || sample_id), sample_id) <= quota AS is_test
        FROM samples JOIN quotas USING (diagnosis)),
    folds AS (
        SELECT sample_id, diagnosis,
            ((row_number() OVER (ORDER BY diagnosis, draw, sample_id) - 1) % 5)::INT AS fold
        FROM split WHERE NOT is_test)"""

REQUESTS = f"""
    checked_requests AS (
        SELECT DISTINCT *, measurements AS v, CASE
            WHEN len(measurements) IS DISTINCT FROM {len(MEASUREMENTS)} THEN 'bad_length'
            WHEN len([x FOR x IN measurements IF isfinite(x)]) < len(measurements) THEN 'bad_value'
            ELSE 'scored' END AS status
        FROM score_requests),
    requests AS (SELECT * EXCLUDE (status) FROM checked_requests WHERE status = 'scored')"""

ENTRIES = f"""
    entries AS (
        SELECT DISTINCT *, [{MEAN_COLUMNS}] AS v
        FROM form_entries WHERE {all_finite(MEAN_MEASUREMENTS)})"""

LATEST_LABELS = f"""
    truths AS (
        SELECT request_id, confirmation_id, {CLASS_NAME} AS actual
        FROM confirmations WHERE diagnosis IN (0, 1)
        QUALIFY row_number() OVER (
            PARTITION BY request_id ORDER BY confirmed_at DESC, confirmation_id DESC) = 1)"""

ALIGNED_RECORDS = """
    pairs AS (
        SELECT record_id, unnest(readings) AS pair, generate_subscripts(readings, 1) AS pair_no
        FROM named_records),
    winners AS (
        SELECT record_id, pair.feature AS feature, pair.reading AS reading FROM pairs
        QUALIFY row_number() OVER (PARTITION BY record_id, pair.feature ORDER BY pair_no DESC) = 1),
    aligned AS (
        SELECT record_id, list(reading ORDER BY feature_no) AS v,
            coalesce(list(feature ORDER BY feature_no)
                FILTER (NOT coalesce(isfinite(reading), false)), []) AS missing
        FROM (
            SELECT record_id, unnest((SELECT list(feature) FROM saved_linear)) AS feature
            FROM (SELECT DISTINCT record_id FROM named_records))
        JOIN saved_linear USING (feature) LEFT JOIN winners USING (record_id, feature)
        GROUP BY record_id)"""


def scenarios(n_features: int) -> str:
    """Build the ``scenarios`` CTE: feature means with overrides. Must follow SAMPLE_VALUES."""
    return f"""
    overrides AS (
        SELECT scenario_id, feature, reading FROM scenario_edits WHERE isfinite(reading)
        QUALIFY row_number() OVER (
            PARTITION BY scenario_id, feature ORDER BY edited_at DESC, edit_id DESC) = 1),
    scenarios AS (
        SELECT scenario_id, count(reading)::INT AS n_overrides,
            coalesce(bool_and(reading BETWEEN lowest AND highest), true) AS in_range,
            list(coalesce(reading, average) ORDER BY feature_no) AS v
        FROM (
            SELECT scenario_id, unnest(range({n_features})) AS feature_no
            FROM (SELECT DISTINCT scenario_id FROM scenario_edits))
        JOIN ranges USING (feature_no) LEFT JOIN overrides USING (scenario_id, feature)
        GROUP BY scenario_id)"""
