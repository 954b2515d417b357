"""Model serialization as portable tables with one row per node, for scoring in any SQL engine."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.boosting import Classifier
from tillwatch.models.trees import Tree

# Split condition and children of an internal node; these columns are null for leaves.
SPLIT_COLUMNS = {
    "feature": pa.string(),
    "threshold": pa.float64(),
    "left_node": pa.int32(),
    "right_node": pa.int32(),
}
NODE_KEY = {"tree_no": pa.int32(), "node_no": pa.int32()}


def trees_from_nodes(nodes: DataFrame, value_field: str) -> list[Tree]:
    """Collect a newly trained node table into trees; the model's settings bound its size."""
    by_tree: dict[int, dict[int, dict]] = {}
    for node in (
        nodes.select(*NODE_KEY, *SPLIT_COLUMNS, value_field).toArrow().to_pylist()
    ):
        by_tree.setdefault(node["tree_no"], {})[node["node_no"]] = node
    return [
        Tree.from_nodes(by_tree[tree_no], value_field) for tree_no in sorted(by_tree)
    ]


def classifier_nodes(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return the classifier's node table. Leaf values are already scaled by the learning rate."""
    records = [
        {"tree_no": tree_no, "node_no": node_no, **node}
        for tree_no, tree in enumerate(classifier.trees)
        for node_no, node in enumerate(tree.to_nodes("leaf_value"))
    ]
    schema = pa.schema({**NODE_KEY, **SPLIT_COLUMNS, "leaf_value": pa.float64()})
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def classifier_from_nodes(nodes: DataFrame) -> Classifier:
    return Classifier(trees_from_nodes(nodes, "leaf_value"))
