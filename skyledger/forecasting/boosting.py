"""Gradient-boosted trees for training sets that are too large for MLlib's cache.

MLlib caches several objects per row and reads them at every level of every tree. Here, each
boosting iteration caches only 14 bytes per row (the bin indices and the target) and fits its tree
with the same histogram-based algorithm used for large random forests.
"""

from functools import partial

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from skyledger.forecasting.forest import as_model, binned_blocks, grow_trees
from skyledger.forecasting.histograms import (
    TARGET_BLOCK,
    target_histograms,
    to_target_blocks,
)
from skyledger.forecasting.trees import Tree
from skyledger.sources.scratch import scratch_scope


@scratch_scope()
def boost(booster: GBTRegressor, train: DataFrame, rows: int) -> GBTRegressionModel:
    """Fit an MLlib-compatible GBT model on all of ``train``, whose row count is ``rows``.

    The iteration count, max depth, learning rate and max bins come from ``booster``. As in MLlib,
    the loss is squared error and the first tree has weight 1.
    """
    blocks_df, thresholds = binned_blocks(booster, train, rows)
    weights = [1.0] + [booster.getStepSize()] * (booster.getMaxIter() - 1)
    trees, previous_trees = [], ()
    for weight in weights:
        targets_df = blocks_df.mapInArrow(
            partial(to_target_blocks, earlier=previous_trees), TARGET_BLOCK
        )
        targets_df.persist()
        try:
            new_trees, _ = grow_trees(
                targets_df, target_histograms, thresholds, 1, booster.getMaxDepth()
            )
        finally:
            targets_df.unpersist()
        trees += new_trees
        previous_trees += (_to_binned_tree(new_trees[0], thresholds, weight),)
    return as_model(train.sparkSession, GBTRegressionModel, booster, trees, weights)


def _to_binned_tree(
    nodes: list[dict], thresholds: list[list[float]], weight: float
) -> Tree:
    """Convert a fitted tree to split on bin indices, scaling its leaf values by ``weight``."""

    def build_subtree(node: dict) -> Tree:
        if node["leftChild"] < 0:
            return weight * node["prediction"]
        feature_index = node["split"]["featureIndex"]
        split_bin = thresholds[feature_index].index(
            node["split"]["leftCategoriesOrThreshold"][0]
        )
        return (
            feature_index,
            split_bin,
            build_subtree(nodes[node["leftChild"]]),
            build_subtree(nodes[node["rightChild"]]),
        )

    return build_subtree(nodes[0])
