"""Binary random forest stored as a table with one row per node."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.functions.features import quoted, require_columns
from cytoscore.kernels.arrays import to_matrix
from cytoscore.kernels.trees import ForestLookup, Leaves
from cytoscore.models.classifier import with_scores
from cytoscore.sources.schemas import SAVED_FOREST
from cytoscore.sources.tables import read_table
from cytoscore.sources.workspace import materialize

# Each task receives one tree group's leaves and builds up to 1 kB of lookup tables per node.
NODES_PER_GROUP = 250_000


@dataclass(frozen=True)
class NodeForest:
    """Forest that predicts the probability of class 0 by averaging leaf probabilities over trees.

    Each callable in ``groups`` loads the leaves for a size-limited group of complete trees.
    """

    features: tuple[str, ...]
    class_names: tuple[str, ...]
    nodes: DataFrame
    n_trees: int
    groups: Sequence[Callable[[], Leaves]]

    @property
    def leaves(self) -> Leaves:
        """Leaves from all groups, for searches that need the entire forest in each task."""
        return Leaves(
            *map(
                np.concatenate, zip(*(loader() for loader in self.groups), strict=True)
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """See ``Classifier.score``.

        Leaf probabilities are summed over trees, so a forest of any size can be scored one group
        at a time, materializing the running total between groups. Streaming DataFrames cannot be
        materialized, so their tasks hold all groups in memory.
        """
        require_columns(df, self.features, "the table to score")
        for index, loader in enumerate(self.groups):
            if index and not df.isStreaming:
                df = materialize(df)
            group_sum = self._total_share(loader())
            df = df.withColumn(
                "_share", group_sum + F.col("_share") if index else group_sum
            )
        mean = F.col("_share") / self.n_trees
        return with_scores(df, self.class_names, [mean, 1 - mean]).drop("_share")

    def save(self, spark: SparkSession, path: str) -> None:
        self.nodes.write.parquet(path)

    @classmethod
    def from_table(
        cls, nodes: DataFrame, features: Sequence[str], class_names: Sequence[str]
    ) -> NodeForest:
        """Build and validate a forest from a table with the ``SAVED_FOREST`` schema.

        A record goes to the left child if its value is at most the threshold. A negative
        ``feature_no`` marks a leaf. Forests with multiple groups are loaded and validated lazily.
        """
        names = tuple(features), tuple(class_names)
        head = nodes.limit(NODES_PER_GROUP + 1).toArrow()
        if head.num_rows <= NODES_PER_GROUP:
            leaves = _validate_and_extract_leaves(head, len(features))
            return cls(*names, nodes, len(np.unique(leaves.tree)), [lambda: leaves])

        tree_sizes = sorted(nodes.groupBy("tree_no").count().collect())
        tree_ranges, group_size = [], NODES_PER_GROUP
        for tree_no, n_nodes in tree_sizes:
            if group_size + n_nodes > NODES_PER_GROUP:
                tree_ranges.append([tree_no, tree_no])
                group_size = 0
            tree_ranges[-1][1], group_size = tree_no, group_size + n_nodes

        def load_leaves(first_tree: int, last_tree: int) -> Leaves:
            group_df = nodes.filter(F.col("tree_no").between(first_tree, last_tree))
            return _validate_and_extract_leaves(group_df.toArrow(), len(features))

        return cls(
            *names,
            nodes,
            len(tree_sizes),
            [partial(load_leaves, *bounds) for bounds in tree_ranges],
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        features: Sequence[str],
        class_names: Sequence[str],
    ) -> NodeForest:
        return cls.from_table(
            read_table(spark, path, SAVED_FOREST), features, class_names
        )

    def _total_share(self, leaves: Leaves) -> Column:
        """Return each record's sum of leaf probabilities over one tree group.

        Uses an Arrow UDF because thousands of nested CASE branches would exceed code generation
        limits, and a join per tree level would multiply the row count by the number of trees.
        """

        @F.arrow_udf("double")
        def total_leaf_share(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            forest = ForestLookup(leaves)
            for batch in batches:
                yield pa.array(forest.total_share(to_matrix(batch.flatten())))

        # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter
        # and evaluate it twice.
        return total_leaf_share.asNondeterministic()(
            F.struct(*map(quoted, self.features))
        )


def _validate_and_extract_leaves(nodes: pa.Table, n_features: int) -> Leaves:
    if not nodes.num_rows:
        raise ValueError("a saved forest must have at least one node")
    sorted_nodes = nodes.sort_by("node_id")
    columns = {name: sorted_nodes[name].to_numpy() for name in SAVED_FOREST.required}
    if columns["feature_no"].max() >= n_features:
        raise ValueError(
            f"the saved forest uses more than the {n_features} given features"
        )
    root_tree_ids = np.sort(columns["tree_no"][columns["node_depth"] == 0])
    if not np.array_equal(root_tree_ids, np.unique(columns["tree_no"])):
        raise ValueError("every tree of a saved forest must have exactly one root")
    return _extract_leaves(columns, n_features)


def _extract_leaves(columns: Mapping[str, np.ndarray], n_features: int) -> Leaves:
    """Extract leaves breadth-first, tightening each path's feature bounds at every split."""
    nodes = np.flatnonzero(columns["node_depth"] == 0)
    bounds = np.tile([[-np.inf], [np.inf]], (len(nodes), 1, n_features))
    leaves_by_level = []
    while len(nodes):
        is_leaf = columns["feature_no"][nodes] < 0
        leaves_by_level.append((nodes[is_leaf], bounds[is_leaf]))
        nodes, left_bounds, right_bounds = (
            nodes[~is_leaf],
            bounds[~is_leaf],
            bounds[~is_leaf],
        )
        path_idx = np.arange(len(nodes))
        feature_idx = columns["feature_no"][nodes]
        np.minimum.at(
            left_bounds, (path_idx, 1, feature_idx), columns["threshold"][nodes]
        )
        np.maximum.at(
            right_bounds, (path_idx, 0, feature_idx), columns["threshold"][nodes]
        )
        nodes = np.concatenate(
            [
                _child_indices(columns, nodes, child_column)
                for child_column in ("left_id", "right_id")
            ]
        )
        bounds = np.concatenate([left_bounds, right_bounds])
    nodes, bounds = map(np.concatenate, zip(*leaves_by_level, strict=True))
    tree_order = np.argsort(columns["tree_no"][nodes], kind="stable")
    nodes, bounds = nodes[tree_order], bounds[tree_order]
    return Leaves(
        columns["tree_no"][nodes],
        *bounds.swapaxes(0, 1),
        columns["malignant_share"][nodes],
    )


def _child_indices(
    columns: Mapping[str, np.ndarray], parents: np.ndarray, child_column: str
) -> np.ndarray:
    """Return left or right child indices, requiring increasing depth to rule out cycles."""
    ids = columns["node_id"]
    depth = columns["node_depth"]
    child_ids = columns[child_column][parents]
    children = np.searchsorted(ids, child_ids).clip(max=len(ids) - 1)
    if not ((ids[children] == child_ids) & (depth[children] > depth[parents])).all():
        raise ValueError(
            f"the saved forest has a {child_column} that names no deeper node"
        )
    return children
