"""A fitted classification tree on one-hot categories as a table of questions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession

NODE_SCHEMA = ("node int, column_name string, category string, yes_node int, no_node int, "
               "prediction double, rows long")


def _slots(model: PipelineModel) -> list[tuple[str, str | None]]:
    """Column and category of every position of the feature vector; a block's spare last slot has no category."""
    indexers = [s for prep in model.stages[:-1] for s in getattr(prep, "stages", [prep]) if isinstance(s, StringIndexerModel)]
    return [(s.getInputCol(), value) for s in indexers for value in [*s.labels, None]]


def tree_nodes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per node of the pipeline's tree, the root being 0.

    An inner node asks whether a row holds exactly ``category`` in ``column_name``
    and names the nodes for yes and no; a leaf has nulls there.  ``rows`` counts the
    training rows that reached the node.  The tree is model-sized: it has at most
    2^(depth + 1) nodes.
    """
    slots, found = _slots(model), []

    def add(node) -> int:
        number = len(found)
        found.append(None)
        column = category = yes = no = None
        if node.subtreeDepth() > 0:
            split = node.split()
            column, category = slots[split.featureIndex()]
            # The indicator is 1 for yes; it is split as a category or at a threshold.
            yes_is_left = 1.0 in list(split.leftCategories()) if split.getClass().getSimpleName() == "CategoricalSplit" else split.threshold() >= 1
            left, right = add(node.leftChild()), add(node.rightChild())
            yes, no = (left, right) if yes_is_left else (right, left)
        found[number] = (number, column, category, yes, no, float(node.prediction()),
                         int(sum(node.impurityStats().stats())))
        return number

    add(model.stages[-1]._call_java("rootNode"))
    return spark.createDataFrame(found, NODE_SCHEMA)
