"""Tests comparing the binned tree models used for long histories against MLlib's implementations."""

from __future__ import annotations

import threading
import weakref
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models.binning import BINS, BinnedRows, Block, to_bins
from shelfcast.models.ensembles import fit_boosted_trees, grow_forest
from shelfcast.models.regressors import FOREST, LINEAR, BoostedTrees, RandomForest
from shelfcast.models.training import TimeSplit, predict_all
from shelfcast.models.trees import mean, weighted_prediction
from shelfcast.operators.features import HOLDOUT_START
from shelfcast.plans.features import stage_features
from shelfcast.schemas import SALE_KEY
from shelfcast.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal

SMALL_MODELS = (
    RandomForest(tree_count=4, max_depth=3),
    BoostedTrees(iterations=2, max_depth=2),
    LINEAR,
)


@pytest.fixture
def use_bins(monkeypatch):
    """Return a function that forces binned training and makes checkpointing training vectors fail."""

    def force_binned_training():
        monkeypatch.setattr("shelfcast.models.training.MAX_MLLIB_TREE_ROWS", 0)
        monkeypatch.delattr("shelfcast.models.training.checkpoint")

    return force_binned_training


@pytest.fixture(scope="module")
def split(spark, sample_dir):
    return TimeSplit(stage_features(Warehouse(spark, sample_dir)), HOLDOUT_START)


def errors(model, encoded_df):
    scored_df = (
        model.predict_encoded(encoded_df).dropna(subset="units_sold").orderBy(*SALE_KEY)
    )
    return (
        scored_df.select(F.col("prediction") - F.col("units_sold"))
        .toArrow()[0]
        .to_numpy()
    )


def rmse(model, encoded_df):
    return np.sqrt(np.mean(errors(model, encoded_df) ** 2))


def test_forest_matches_mllib_rmse_and_feature_importances(split, use_bins):
    (mllib_model,) = split.fit([FOREST])
    use_bins()
    (binned_model,) = split.fit([FOREST])
    assert (
        binned_model.fitted.getNumTrees,
        max(tree.depth for tree in binned_model.fitted.trees),
    ) == (90, 9)
    # MLlib's RMSE on this sample varies across seeds by 1% on the training set and 5% on the holdout set.
    for df, tolerance in ((split.training(), 0.01), (split.holdout(), 0.05)):
        assert rmse(binned_model, df) == pytest.approx(
            rmse(mllib_model, df), rel=tolerance
        )
    importances = [
        model.fitted.featureImportances.toArray()
        for model in (binned_model, mllib_model)
    ]
    np.testing.assert_allclose(*importances, atol=0.08)


def test_forest_is_independent_of_partitioning_and_nodes_per_job(
    split, use_bins, monkeypatch
):
    use_bins()
    (baseline_model,) = split.fit(SMALL_MODELS[:1])
    monkeypatch.setattr("shelfcast.models.ensembles.NODES_PER_JOB", 8)
    (repartitioned_model,) = TimeSplit(
        split.features.repartition(3), HOLDOUT_START
    ).fit(SMALL_MODELS[:1])
    np.testing.assert_array_equal(
        errors(baseline_model, split.holdout()),
        errors(repartitioned_model, split.holdout()),
    )


def test_boosting_predictions_match_mllib(split, use_bins, monkeypatch):
    boosting = BoostedTrees(iterations=6)
    (mllib_model,) = split.fit([boosting])
    use_bins()
    monkeypatch.setattr("shelfcast.models.ensembles.ROUNDS_PER_LINEAGE", 3)
    (binned_model,) = TimeSplit(split.features.repartition(3), HOLDOUT_START).fit(
        [boosting]
    )
    np.testing.assert_allclose(
        errors(binned_model, split.training()),
        errors(mllib_model, split.training()),
        atol=1e-6,
    )


def test_forest_truncated_from_larger_forest_matches_standalone_fit(
    split, use_bins, monkeypatch
):
    use_bins()
    (standalone_model,) = split.fit([RandomForest(2, 2)])
    monkeypatch.setattr(
        "shelfcast.models.tree_models.grow_forest",
        grow_forest_spy := Mock(wraps=grow_forest),
    )
    truncated_model, _ = split.fit([RandomForest(2, 2), RandomForest(4, 3)])
    assert grow_forest_spy.call_count == 1
    np.testing.assert_array_equal(
        errors(truncated_model, split.holdout()),
        errors(standalone_model, split.holdout()),
    )


def test_batch_scoring_matches_model_predictions(split, use_bins):
    use_bins()
    for model in split.fit(SMALL_MODELS[:2]):
        assert model.batch_scorer
        assert_rows_equal(
            predict_all(split.holdout(), [model], ["prediction"]),
            model.predict_encoded(split.holdout()),
        )


@pytest.fixture(scope="module")
def noise(spark):
    """Return random labelled data with odd row and feature counts, as one block and split into several blocks."""
    rng = np.random.default_rng(0)
    edges = [np.arange(BINS - 1.0)] * 5
    bins = to_bins(edges, rng.integers(BINS, size=(5, 3001)))
    labels = rng.integers(100, size=3001) + 9.0 * bins.sum(axis=0)
    full_block = Block(bins, labels, rng.integers(2**32, size=3001, dtype=np.uint32))
    chunks = zip(
        *(np.array_split(array, 7, axis=-1) for array in full_block), strict=True
    )
    return full_block, BinnedRows(
        spark.sparkContext.parallelize([Block(*chunk) for chunk in chunks], 2), edges
    )


def walk(tree, row):
    node = 0
    for level in tree.levels:
        if not level.is_split[node]:
            return mean(level.left_sums + level.right_sums)[node]
        node = 2 * level.is_split[:node].sum() + (
            row[level.input[node]] > level.edge[node]
        )
    return mean(tree.levels[-1].child_sums)[node]


def test_paired_features_and_bitwise_routing_match_unpaired_tree_traversal(
    noise, monkeypatch
):
    (full_block, rows), boosting = noise, BoostedTrees(iterations=1, max_depth=10)
    (paired_tree,), weights = fit_boosted_trees(rows, boosting)
    monkeypatch.setattr("shelfcast.models.ensembles.MAX_PAIRED_NODES", 0)
    (unpaired_tree,), _ = fit_boosted_trees(rows, boosting)
    assert len(paired_tree.levels) == 10
    assert weighted_prediction([paired_tree], weights, full_block.bins).tolist() == [
        walk(unpaired_tree, row) for row in full_block.bins.T
    ]


def test_forest_releases_processed_blocks_and_is_independent_of_block_size(
    spark, noise
):
    (full_block, rows), forest = noise, RandomForest(3, 3)

    def assert_blocks_released(blocks):
        weak_refs = []
        for block in blocks:
            assert sum(ref() is not None for ref in weak_refs) <= 1
            block_copy = block._replace(bins=block.bins.copy())
            weak_refs.append(weakref.ref(block_copy.bins))
            yield block_copy

    actual = grow_forest(
        rows._replace(blocks=rows.blocks.mapPartitions(assert_blocks_released)), forest
    )
    expected = grow_forest(
        rows._replace(blocks=spark.sparkContext.parallelize([full_block], 1)), forest
    )
    np.testing.assert_equal(
        [tree.levels for tree in actual], [tree.levels for tree in expected]
    )
