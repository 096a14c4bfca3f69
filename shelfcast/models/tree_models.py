"""Convert trained trees to MLlib's persistence format so they score, save and load as native MLlib models."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.binning import BinnedRows, to_bins
from shelfcast.models.ensembles import fit_boosted_trees, grow_forest
from shelfcast.models.regressors import BoostedTrees, RandomForest
from shelfcast.models.trees import Tree, mean, weighted_prediction
from shelfcast.scratch import new_folder
from shelfcast.session import create_summary_df
from shelfcast.sources import files

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
_NO_SPLIT = (-1.0, -1, -1, (-1, [], -1))


class Fit(NamedTuple):
    """A fitted model and, for tree ensembles, an equivalent vectorized scorer over the feature columns."""

    model: Model
    batch_scorer: Callable[..., Column] | None = None


def fit_trees(
    spark: SparkSession,
    binned_rows: BinnedRows,
    regressors: Sequence[RandomForest | BoostedTrees],
) -> list[Fit]:
    """Train the regressors sequentially, since each one already uses all cores."""
    forests = [
        regressor for regressor in regressors if isinstance(regressor, RandomForest)
    ]
    results = []
    grow_forest_cached = cache(partial(grow_forest, binned_rows))
    for regressor in regressors:
        if isinstance(regressor, BoostedTrees):
            trees, weights = fit_boosted_trees(binned_rows, regressor)
        else:
            full_depth_trees = grow_forest_cached(
                _largest_containing_forest(regressor, forests)
            )[: regressor.tree_count]
            trees = [
                Tree(tree.levels[: regressor.max_depth]) for tree in full_depth_trees
            ]
            weights = [1.0] * len(full_depth_trees)
        scorer = _make_batch_scorer(
            trees, weights, len(trees) if regressor in forests else 1, binned_rows.edges
        )
        results.append(
            Fit(
                _to_spark_model(spark, regressor, trees, weights, binned_rows.edges),
                scorer,
            )
        )
    return results


def _make_batch_scorer(
    trees: Sequence[Tree],
    weights: Sequence[float],
    divisor: int,
    bin_edges: Sequence[np.ndarray],
) -> Callable[..., Column]:
    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        bins = to_bins(bin_edges, [column.to_numpy() for column in columns])
        return pa.array(weighted_prediction(trees, weights, bins) / divisor)

    return score


def _largest_containing_forest(
    forest: RandomForest, forests: Sequence[RandomForest]
) -> RandomForest:
    """Return the largest forest that can be truncated to exactly ``forest``. Single-tree forests are never shared."""
    containing_forests = [
        other
        for other in forests
        if other.seed == forest.seed and other.tree_count >= forest.tree_count > 1
        if other.max_depth >= forest.max_depth
    ]
    return max(
        containing_forests,
        key=lambda other: (other.tree_count, other.max_depth),
        default=forest,
    )


def _to_spark_model(
    spark: SparkSession,
    regressor: RandomForest | BoostedTrees,
    trees: Sequence[Tree],
    weights: Sequence[float],
    bin_edges: Sequence[np.ndarray],
) -> Model:
    estimator_params = {
        param.name: value
        for param, value in regressor.estimator().extractParamMap().items()
    }

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "timestamp": 0,
                "paramMap": params,
                "defaultParamMap": {},
                **sizes,
            }
        )

    model_dir = new_folder(spark, "trees")
    model_metadata = build_metadata(
        regressor.fitted_type.__name__,
        estimator_params,
        numFeatures=len(bin_edges),
        numTrees=len(trees),
    )
    files.create_text_file(spark, f"{model_dir}/metadata", "part-00000", model_metadata)
    tree_rows = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), weight)
        for tree_id, weight in enumerate(weights)
    ]
    create_summary_df(spark, tree_rows, _TREE_SCHEMA).write.parquet(
        f"{model_dir}/treesMetadata"
    )
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_node_rows(tree, bin_edges)
    ]
    create_summary_df(spark, node_rows, _NODE_SCHEMA).write.parquet(f"{model_dir}/data")
    return regressor.fitted_type.load(model_dir)


def _iter_node_rows(tree: Tree, bin_edges: Sequence[np.ndarray]) -> Iterator[tuple]:
    """Yield node rows breadth-first. Impurity is left as NaN, since predictions and feature importances don't use it."""
    splits, child_id = [], 1
    for level in tree.levels:
        for feature_idx, edge_idx, gain in zip(
            level.input.tolist(), level.edge, level.gain.tolist(), strict=True
        ):
            splits.append(
                (
                    gain,
                    child_id,
                    child_id + 1,
                    (feature_idx, [bin_edges[feature_idx][edge_idx]], -1),
                )
                if gain > 0
                else _NO_SPLIT
            )
            child_id += 2 * (gain > 0)
    root_sums = tree.levels[0].left_sums + tree.levels[0].right_sums
    all_sums = np.concatenate([root_sums, *[level.child_sums for level in tree.levels]])
    for node_id, (sums, split) in enumerate(
        zip(all_sums, splits + [_NO_SPLIT] * tree.open_nodes, strict=True)
    ):
        yield node_id, mean(sums), np.nan, [sums.real, sums.imag, np.nan], int(
            sums.real
        ), *split
