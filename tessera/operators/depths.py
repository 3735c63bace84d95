"""Scores of a fitted tree or forest at every smaller depth, without fitting it again.

A tree is grown level by level, and no split depends on how deep the tree may still
grow.  So a shallower tree is the deep one cut off: each row's leaf leads to its
ancestor at the wanted depth, and the ancestor's value is the shallow tree's answer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def _cut(nodes: dict[int, Row], depth: int, node: int = 0, level: int = 0) -> tuple[list[float], float | None]:
    """The value of each leaf below ``node`` once the tree is cut at ``depth``, and the class or value if ``node`` is then a leaf.

    Two leaves with the same answer become one, as they do when a tree is fitted.
    """
    own = nodes[node]
    stats = own.impurityStats
    share = stats[1] / sum(stats) if len(stats) == 2 else None  # two classes: the share of class 1
    if own.leftChild < 0:
        return [own.prediction if share is None else share], own.prediction
    left, answer = _cut(nodes, depth, own.leftChild, level + 1)
    right, other = _cut(nodes, depth, own.rightChild, level + 1)
    leaves = len(left) + len(right)
    if level >= depth:
        return [own.prediction if share is None else share] * leaves, own.prediction
    if answer is not None and answer == other:
        return [answer if share is None else share] * leaves, answer
    return left + right, None


def leaf_values(spark: SparkSession, model: Model, depths: Sequence[int], folder: str) -> np.ndarray:
    """The answer at each depth for every leaf of every tree: an array of trees x leaves x depths.

    The nodes, at most 2^(depth + 1) a tree, are read from the model's saved form
    in ``folder``, which must be new.
    """
    model.write().save(folder)
    rows = spark.read.parquet(f"{folder}/data")
    if "nodeData" not in rows.columns:  # a single tree
        rows = rows.select(F.lit(0).alias("treeID"), F.struct("*").alias("nodeData"))
    trees: dict[int, dict[int, Row]] = {}
    for r in rows.select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
                         "nodeData.rightChild").collect():
        trees.setdefault(r.treeID, {})[r.id] = r
    values = [np.array([_cut(trees[t], depth)[0] for depth in depths]).T for t in sorted(trees)]
    found = np.zeros((len(values), max(map(len, values)), len(depths)))
    for tree, answers in enumerate(values):
        found[tree, :len(answers)] = answers
    return found


def score_depths(model: Model, rows: DataFrame, depths: Sequence[int], folder: str) -> DataFrame:
    """``rows`` with one column ``depth_<d>`` for each depth: the mean answer of the trees cut there.

    The answer is the prediction of a regression tree and the share of class 1 of a
    tree with two classes.  ``model`` must be at least as deep as the largest depth.
    """
    values = leaf_values(rows.sparkSession, model, depths, folder)

    @F.pandas_udf("array<double>")
    def answers(leaves: pd.Series) -> pd.Series:
        found = np.stack(leaves.to_numpy()).astype(int)
        total = sum(values[tree, found[:, tree]] for tree in range(len(values)))
        return pd.Series(list(total / len(values)))

    scored = model.copy().setLeafCol("_leaf").transform(rows)
    single = scored.schema["_leaf"].dataType.typeName() == "double"  # a single tree, not a vector of trees
    scored = scored.withColumn("_answers", answers(F.array("_leaf") if single else vector_to_array("_leaf")))
    return scored.select(*rows.columns, *[F.get("_answers", F.lit(i)).alias(f"depth_{d}") for i, d in enumerate(depths)])
