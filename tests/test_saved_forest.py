import numpy as np
import pandas as pd
import pytest

from cytoscore.kernels import trees
from cytoscore.models import node_forest
from cytoscore.models.node_forest import NodeForest
from cytoscore.queries import explanation
from cytoscore.sources.schemas import SAVED_FOREST
from cytoscore.sources.tables import create_literal_table
from cytoscore.spec import DIAGNOSES, MEAN_MEASUREMENTS
from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import TOY_SPEC, make_toy_table

X, SIZE = TOY_SPEC.features

# Two decision stumps, one per feature, that predict malignant for values above 1.
STUMPS = [
    (10, 0, 0, 0, 1.0, 30, 20, 0.5),
    (30, 0, 1, -1, 0.0, 30, 30, 0.0),
    (20, 0, 1, -1, 0.0, 20, 20, 1.0),
    (7, 1, 0, 1, 1.0, 8, 9, 0.5),
    (8, 1, 1, -1, 0.0, 8, 8, 0.0),
    (9, 1, 1, -1, 0.0, 9, 9, 1.0),
]


def make_forest(spark, nodes):
    nodes_df = create_literal_table(spark, nodes, SAVED_FOREST.ddl)
    return NodeForest.from_table(nodes_df, TOY_SPEC.features, DIAGNOSES)


def generate_full_trees(depths, rng):
    """Generate full binary trees with random splits, so that some leaves are unreachable."""
    nodes = []
    for tree_id, depth in enumerate(depths):
        id_offset = 1000 * tree_id
        for i in range(1, 2 ** (depth + 1)):
            level = i.bit_length() - 1
            split = (
                rng.integers(2),
                rng.integers(20) / 2,
                id_offset + 2 * i,
                id_offset + 2 * i + 1,
            )
            if level == depth:
                split = (-1, 0.0, id_offset + i, id_offset + i)
            nodes.append((id_offset + i, tree_id, level, *split, rng.random()))
    return nodes


@pytest.mark.parametrize("words_per_table", [3, trees.WORDS_PER_TABLE])
def test_forest_lookup_matches_reference_traversal(spark, monkeypatch, words_per_table):
    monkeypatch.setattr(trees, "WORDS_PER_TABLE", words_per_table)
    rng = np.random.default_rng(6)
    nodes = generate_full_trees([0, 1, 6, 8, 3], rng)
    records = np.vstack([rng.integers(-2, 42, (400, 2)) / 4, [[-1e300, 1e300]]])
    reference = brute_force.ReferenceForest(
        pd.DataFrame(nodes, columns=list(SAVED_FOREST.required))
    )
    probabilities = trees.ForestLookup(make_forest(spark, nodes).leaves).mean_share(
        records
    )
    assert probabilities == pytest.approx(
        [reference.p_malignant(record) for record in records]
    )


def test_value_at_threshold_goes_left_and_tie_predicts_malignant(spark):
    df = make_toy_table(spark, [(0, 1.0, 1.0), (0, np.nextafter(1, 2), 1.0)])
    scores_df = (
        make_forest(spark, STUMPS).score(df).select("id", "predicted", "p_malignant")
    )
    assert_same_rows(scores_df, [(0, "benign", 0.0), (1, "malignant", 0.5)])


@pytest.mark.parametrize(
    "nodes, message",
    [
        ([], "at least one node"),
        (STUMPS[1:], "exactly one root"),
        (STUMPS[:-1], "right_id that names no deeper node"),
        ([(1, 0, 0, 0, 1.0, 1, 1, 0.5)], "left_id that names no deeper node"),
        ([(1, 0, 0, 2, 1.0, 1, 1, 0.5)], "more than the 2 given features"),
    ],
)
def test_malformed_forest_is_rejected(spark, nodes, message):
    with pytest.raises(ValueError, match=message):
        make_forest(spark, nodes)


def test_large_forest_is_scored_in_groups_of_whole_trees(spark, monkeypatch):
    monkeypatch.setattr(node_forest, "NODES_PER_GROUP", 40)
    rng = np.random.default_rng(8)
    nodes = generate_full_trees([3, 3, 0, 6, 4, 1], rng)
    forest = make_forest(spark, nodes)
    records = rng.integers(-2, 42, (100, 2)) / 4
    assert [len(set(load_group().tree)) for load_group in forest.groups] == [3, 1, 2]
    reference = brute_force.ReferenceForest(
        pd.DataFrame(nodes, columns=list(SAVED_FOREST.required))
    )
    expected = [reference.p_malignant(record) for record in records]
    scores_df = forest.score(
        make_toy_table(spark, [(0, *record) for record in records])
    )
    assert_same_rows(scores_df.select("id", "p_malignant"), enumerate(expected))
    assert trees.ForestLookup(forest.leaves).mean_share(records) == pytest.approx(
        expected
    )


def test_changes_to_flip_matches_reference_greedy_search(spark, rough_dir):
    features = list(MEAN_MEASUREMENTS)
    forest = brute_force.ReferenceForest(brute_force.read(rough_dir, "saved_forest"))
    benign_means = (
        brute_force.split_samples(rough_dir)
        .query("label == 1")[features]
        .mean()
        .to_dict()
    )

    def rescore(entry, changed):
        return forest.p_malignant(
            [(benign_means if f in changed else entry)[f] for f in features]
        )

    expected = []
    for entry in brute_force.read(rough_dir, "form_entries").to_dict("records"):
        if (
            not np.isfinite([entry[name] for name in features]).all()
            or rescore(entry, []) < 0.5
        ):
            continue
        changed = []
        while len(changed) < len(features) and rescore(entry, changed) >= 0.5:
            candidates = [[*changed, name] for name in features if name not in changed]
            changed = candidates[
                np.argmin(
                    [round(rescore(entry, candidate), 9) for candidate in candidates]
                )
            ]
        final_score = rescore(entry, changed)
        expected.append(
            (
                entry["entry_id"],
                changed,
                rescore(entry, []),
                final_score,
                final_score < 0.5,
            )
        )
    assert_same_rows(explanation.changes_to_flip(spark, rough_dir), expected)
