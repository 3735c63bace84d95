"""Model constructors and fitted preparation for the three learning jobs.

Models are MLlib estimators: their fits are distributed (trees aggregate split
statistics per level across tasks; linear models aggregate normal equations).
Preparation that must be reused at scoring time is kept as fitted MLlib stages,
so a saved ``PipelineModel`` carries it to a later job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.features import fit_vocabulary, indexers_from_vocabulary

SEED = 12345


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = SEED, label_col: str = "label",
                  features_col: str = "features") -> DecisionTreeClassifier:
    """Binary classification tree grown by Gini gain."""
    return DecisionTreeClassifier(featuresCol=features_col, labelCol=label_col, impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)


def forest_classifier(max_depth: int = 5, max_bins: int = 32, trees: int = 20, seed: int = SEED,
                      label_col: str = "label", features_col: str = "features") -> RandomForestClassifier:
    """Vote of Gini trees grown on bootstrap samples."""
    return RandomForestClassifier(featuresCol=features_col, labelCol=label_col, impurity="gini", numTrees=trees,
                                  maxDepth=max_depth, maxBins=max_bins, bootstrap=True, seed=seed)


def gbt_classifier(max_depth: int = 5, max_bins: int = 32, rounds: int = 10, step: float = 0.1, seed: int = SEED,
                   label_col: str = "label", features_col: str = "features") -> GBTClassifier:
    """Gradient-boosted trees under logistic loss, no subsampling."""
    return GBTClassifier(featuresCol=features_col, labelCol=label_col, maxIter=rounds, stepSize=step,
                         maxDepth=max_depth, maxBins=max_bins, subsamplingRate=1.0, seed=seed)


def gbt_regressor(max_depth: int = 7, max_bins: int = 28, rounds: int = 10, step: float = 0.1,
                  seed: int = SEED, label_col: str = "target", features_col: str = "features") -> GBTRegressor:
    """Gradient-boosted regression trees under squared loss, no subsampling."""
    return GBTRegressor(featuresCol=features_col, labelCol=label_col, lossType="squared",
                        maxIter=rounds, stepSize=step, maxDepth=max_depth, maxBins=max_bins,
                        subsamplingRate=1.0, featureSubsetStrategy="all", seed=seed)


def forest_regressor(max_depth: int = 7, max_bins: int = 28, trees: int = 20, seed: int = SEED,
                     label_col: str = "target", features_col: str = "features") -> RandomForestRegressor:
    """Average of regression trees grown on bootstrap samples."""
    return RandomForestRegressor(featuresCol=features_col, labelCol=label_col, numTrees=trees,
                                 maxDepth=max_depth, maxBins=max_bins, bootstrap=True, seed=seed)


def linear_regressor(reg_param: float = 0.0, elastic_net_param: float = 0.0, label_col: str = "target",
                     features_col: str = "features") -> LinearRegression:
    """Least squares with intercept and an elastic-net penalty.

    With up to 4096 features the fit aggregates the normal equations in one
    distributed pass and solves them on the driver (an L1 part by OWL-QN on the
    aggregated statistics), so every grid point costs one scan.
    """
    return LinearRegression(featuresCol=features_col, labelCol=label_col, regParam=reg_param,
                            elasticNetParam=elastic_net_param, fitIntercept=True, maxIter=10000,
                            tol=1e-6, standardization=True, solver="auto")


def class_one_probability(col: str = "probability") -> F.Column:
    """Probability of class 1 from MLlib's probability vector."""
    return vector_to_array(F.col(col)).getItem(1)


def categorical_preparation(train: DataFrame, cols: Sequence[str], unseen: str = "keep",
                            features_col: str = "features") -> PipelineModel:
    """Fitted indexers, one-hot blocks and assembler for categorical columns.

    The vocabulary is learned from ``train`` in one scan (count descending, ties by
    code point).  ``unseen="keep"`` gives every block a spare last slot for values
    outside the vocabulary, so scoring never fails on a new category; a model never
    splits on the spare slot because training rows never set it.  Every category
    keeps its own slot (no slot is dropped).
    """
    idx_cols = [f"{c}__idx" for c in cols]
    vec_cols = [f"{c}__vec" for c in cols]
    vocab = fit_vocabulary(train, cols)
    indexers = indexers_from_vocabulary(vocab, cols, idx_cols, unseen=unseen)
    encoder = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=False, handleInvalid="error")
    assembler = VectorAssembler(inputCols=vec_cols, outputCol=features_col)
    # The encoder reads block widths from the indexer's column metadata: no scan.
    return Pipeline(stages=[*indexers, encoder, assembler]).fit(train)


def numeric_preparation(train: DataFrame, cols: Sequence[str], features_col: str = "features",
                        scale: bool = True) -> PipelineModel:
    """Fitted assembler and (optionally) standard scaler for numeric columns.

    The scaler learns each column's mean and sample standard deviation from
    ``train`` in one aggregate; a constant column scales to 0.0.
    """
    raw = f"{features_col}__raw" if scale else features_col
    stages = [VectorAssembler(inputCols=list(cols), outputCol=raw, handleInvalid="error")]
    if scale:
        stages.append(StandardScaler(inputCol=raw, outputCol=features_col, withMean=True, withStd=True))
    return Pipeline(stages=stages).fit(train)
