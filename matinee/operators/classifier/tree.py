"""An entropy-based decision tree, trained with ``pyspark.ml`` and applied as a SQL expression."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, log2

from matinee.functions.literals import (
    nested_literal,
    create_small_dataframe,
    sql_double,
)
from matinee.operators.classifier.pages import feature_columns, feature_vector

DEPTH = 5
BINS = 32
ROOT = 1

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_NODES_SCHEMA = "node_id int, feature string, threshold double, prediction int"


@dataclass(frozen=True)
class Tree:
    """A decision tree. Node ``n`` has children ``2n`` (value <= threshold) and ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    leaves: dict[int, int] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, points: DataFrame, max_depth: int = DEPTH, max_bins: int = BINS
    ) -> Tree:
        """Fit a tree on materialized points, splitting at approximate feature quantiles."""
        if points.isEmpty():
            return cls(leaves={ROOT: 0})
        feature_cols = feature_columns(points)
        train_df = points.select(
            col("label").alias("label", metadata=_BINARY_LABEL_METADATA),
            array_to_vector(feature_vector(points)).alias("features"),
        )
        model = DecisionTreeClassifier(
            impurity="entropy", maxDepth=max_depth, maxBins=max_bins, seed=0
        ).fit(train_df)
        # The tree nodes are only exposed by the underlying JVM model.
        tree = cls()
        pending = {ROOT: model._java_obj.rootNode()}
        while pending:
            node_id, node = pending.popitem()
            if node.numDescendants():
                split = node.split()
                tree.splits[node_id] = (
                    feature_cols[split.featureIndex()],
                    split.threshold(),
                )
                pending |= {
                    2 * node_id: node.leftChild(),
                    2 * node_id + 1: node.rightChild(),
                }
            else:
                tree.leaves[node_id] = int(node.prediction())
        return tree

    @classmethod
    def from_table(cls, table: DataFrame) -> Tree:
        """Load a tree from an `as_table` result."""
        nodes = table.collect()
        return cls(
            {
                node.node_id: (node.feature, node.threshold)
                for node in nodes
                if node.feature
            },
            {node.node_id: node.prediction for node in nodes if not node.feature},
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with a split's feature and threshold or a leaf's prediction."""
        splits = (
            {"node_id": node, "feature": name, "threshold": threshold}
            for node, (name, threshold) in self.splits.items()
        )
        leaves = (
            {"node_id": node, "prediction": label}
            for node, label in self.leaves.items()
        )
        return create_small_dataframe(spark, [*splits, *leaves], _NODES_SCHEMA)

    def prediction(self) -> Column:
        """Return the majority label of each row's leaf. Ties predict 0."""
        return expr(self._walk(ROOT, self.leaves.get))

    def path(self) -> Column:
        """Return the decision path as a struct of ``features`` and ``thresholds``, root first."""
        paths = {}
        for leaf in self.leaves:
            ancestors = [
                self.splits[leaf >> i] for i in range(leaf.bit_length() - 1, 0, -1)
            ]
            names, thresholds = zip(*ancestors) if ancestors else ((), ())
            paths[leaf] = {"features": names, "thresholds": thresholds}
        schema = (
            "map<string, struct<features: array<string>, thresholds: array<double>>>"
        )
        return nested_literal(paths, schema)[expr(self._walk(ROOT, int)).cast("string")]

    def describe(self, points: DataFrame) -> DataFrame:
        """Return the split, counts, entropy and majority label of each node the points reach."""
        leaf_counts = points.groupBy(expr(self._walk(ROOT, int)).alias("leaf")).agg(
            count("*").alias("n_rows"), F.sum("label").alias("n_positive")
        )
        path = expr(
            "transform(sequence(0, length(bin(leaf)) - 1), up -> shiftright(leaf, up))"
        )
        node_counts = (
            leaf_counts.withColumn("node_id", explode(path))
            .groupBy("node_id")
            .agg(
                F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive")
            )
        )
        splits = {
            node: {"feature": name, "threshold": t}
            for node, (name, t) in self.splits.items()
        }
        by_node = nested_literal(
            splits, "map<string, struct<feature: string, threshold: double>>"
        )
        split = by_node[col("node_id").cast("string")]
        pos_rate = col("n_positive") / col("n_rows")
        entropy = sum(
            coalesce(-p * log2(p), lit(0.0)) for p in (pos_rate, 1 - pos_rate)
        )
        return node_counts.select(
            "node_id",
            split["feature"].alias("feature"),
            split["threshold"].alias("threshold"),
            "n_rows",
            "n_positive",
            entropy.alias("entropy"),
            (2 * col("n_positive") > col("n_rows")).cast("int").alias("prediction"),
        )

    def _walk(self, node: int, get_leaf_value: Callable[[int], int]) -> str:
        if node in self.leaves:
            return str(get_leaf_value(node))
        name, threshold = self.splits[node]
        left = self._walk(2 * node, get_leaf_value)
        right = self._walk(2 * node + 1, get_leaf_value)
        return f"IF({name} <= {sql_double(threshold)}, {left}, {right})"
