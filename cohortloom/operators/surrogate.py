"""Explain segments with a shallow surrogate decision tree and extract if-then rules from it."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.errors import NotEnoughDataError
from cohortloom.frames import segment_counts, create_small_dataframe
from cohortloom.functions.sql import array, double, argmax_label, quote
from cohortloom.operators.classifier_input import LABEL, VECTOR, build_training_examples
from cohortloom.schema import SEGMENT

ROOT_NODE_ID = 1
CANDIDATE_THRESHOLDS = 256

_NODE_LINE_PATTERN = re.compile(
    r"^ +(?:If \(feature (\d+) <= (\S+)\)|Predict: )", re.MULTILINE
)


@dataclass(frozen=True)
class Tree:
    """A decision tree whose node `i` routes rows with `feature <= threshold` to `2i` and the rest to `2i + 1`."""

    splits: dict[int, tuple[str, float]]
    segments: tuple[int, ...]

    @property
    def nodes(self) -> list[int]:
        return [
            ROOT_NODE_ID,
            *(child for node in self.splits for child in (2 * node, 2 * node + 1)),
        ]

    def leaf_of_row(self, node: int = ROOT_NODE_ID) -> str:
        """Build a SQL expression for the ID of the leaf that a row reaches from `node`."""
        if node not in self.splits:
            return str(node)
        feature, threshold = self.splits[node]
        left = self.leaf_of_row(2 * node)
        right = self.leaf_of_row(2 * node + 1)
        return f"if({quote(feature)} <= {double(threshold)}, {left}, {right})"

    def conditions(self, node: int) -> list[str]:
        """Return the human-readable split conditions on the path from the root to `node`."""
        if node == ROOT_NODE_ID:
            return []
        feature, threshold = self.splits[node // 2]
        return [
            *self.conditions(node // 2),
            f"{feature} {'>' if node & 1 else '<='} {threshold!r}",
        ]


def fit_tree(
    customers_df: DataFrame, features: Sequence[str], max_depth: int = 3, seed: int = 42
) -> Tree:
    """Fit a Gini decision tree that predicts `segment` from unscaled features with no missing values."""
    segments = tuple(segment_counts(customers_df, SEGMENT))
    if not segments:
        raise NotEnoughDataError("there are no complete customers to explain")
    if len(segments) == 1:
        return Tree({}, segments)
    classifier = DecisionTreeClassifier(
        featuresCol=VECTOR,
        labelCol=LABEL,
        maxDepth=max_depth,
        maxBins=CANDIDATE_THRESHOLDS,
        seed=seed,
    )
    model = classifier.fit(build_training_examples(customers_df, features, segments))
    return Tree(
        dict(
            _parse_splits(
                _NODE_LINE_PATTERN.finditer(model.toDebugString), features, ROOT_NODE_ID
            )
        ),
        segments,
    )


def _parse_splits(
    matches: Iterator[re.Match], features: Sequence[str], node: int
) -> Iterator[tuple[int, tuple[str, float]]]:
    """Yield the splits of the subtree at `node`. PySpark exposes a tree only as text, one node per line in preorder."""
    feature_index, threshold = next(matches).groups()
    if feature_index is not None:
        yield node, (features[int(feature_index)], float(threshold))
        yield from _parse_splits(matches, features, 2 * node)
        yield from _parse_splits(matches, features, 2 * node + 1)


def describe_nodes(tree: Tree, customers_df: DataFrame) -> DataFrame:
    """Return each node's split, rule, customer count, segment distribution and Gini impurity."""
    nodes_df = create_small_dataframe(
        customers_df.sparkSession,
        (
            (
                node,
                *tree.splits.get(node, (None, None)),
                " AND ".join(tree.conditions(node)) or "TRUE",
            )
            for node in tree.nodes
        ),
        "node_id int, feature string, threshold double, rule_text string",
    )
    ancestors_expr = array(
        f"shiftright(leaf, {level})" for level in range(max(tree.nodes).bit_length())
    )
    counts_expr = array(
        f"sum(if({SEGMENT} = {segment}L, count, 0))" for segment in tree.segments
    )
    return (
        customers_df.groupBy(F.expr(f"{tree.leaf_of_row()} AS leaf"), SEGMENT)
        .count()
        .selectExpr(f"explode({ancestors_expr}) AS node_id", SEGMENT, "count")
        .groupBy("node_id")
        .agg(
            F.expr("sum(count) AS n_customers"),
            F.expr(f"{counts_expr} AS segment_counts"),
        )
        .join(F.broadcast(nodes_df), "node_id")
        .selectExpr(
            "node_id",
            "feature",
            "threshold",
            "n_customers",
            "segment_counts",
            "1 - aggregate(segment_counts, 0.0D, (sum, n) -> sum + pow(n / n_customers, 2)) AS gini",
            f"{argmax_label(tree.segments, 'segment_counts')} AS majority_segment",
            "rule_text",
        )
    )


def segment_rules(tree: Tree, customers_df: DataFrame) -> DataFrame:
    """Return one if-then rule per leaf, with its support (customer count) and purity (fraction correct)."""
    return (
        describe_nodes(tree, customers_df)
        .filter("feature IS NULL")
        .selectExpr(
            "rule_text",
            f"majority_segment AS {SEGMENT}",
            "n_customers AS support",
            "array_max(segment_counts) / n_customers AS purity",
        )
    )
