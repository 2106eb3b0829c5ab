"""Stored per-store forecast models: additive ensembles of oblivious decision trees, which use one split per level."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import ZERO_TOLERANCE

MODEL_FEATURES = (
    "mean_7",
    "mean_28",
    "mean_112",
    "promo_type",
    "promo_day",
    "discount",
    "weekday",
    "holiday",
    "before_holiday",
    "stock_qty",
)


@dataclass(frozen=True)
class TreeModel:
    """An oblivious tree ensemble. `features` and `borders` have shape (depth, trees); `leaves` has one row per tree.

    Shallower trees are padded to the maximum depth with infinite borders (split thresholds), which no value exceeds.
    """

    bias: float
    features: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray

    @classmethod
    def parse(cls, bias: float | None, trees: list[dict] | None) -> TreeModel | None:
        """Parse a stored model. Return None if it has a null, an unknown feature or a tree without 2**depth leaves."""
        if bias is None or trees is None or not all(map(_is_valid_tree, trees)):
            return None
        max_depth = max((len(tree["splits"]) for tree in trees), default=0)
        features = np.zeros((max_depth, len(trees)), int)
        borders = np.full((max_depth, len(trees)), np.inf)
        leaves = np.zeros((len(trees), 2**max_depth))
        for tree_index, tree in enumerate(trees):
            leaves[tree_index, : len(tree["leaves"])] = tree["leaves"]
            for level, split in enumerate(tree["splits"]):
                features[level, tree_index] = MODEL_FEATURES.index(split["feature"])
                borders[level, tree_index] = split["border"]
        return cls(bias, features, borders, leaves)

    def leaves_reached(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each tree and input row. Missing features (NaN) never exceed a border."""
        num_trees, num_leaves = self.leaves.shape
        columns = np.ascontiguousarray(feature_matrix.T)
        leaf_indices = np.zeros(
            (num_trees, len(feature_matrix)), np.min_scalar_type(num_leaves)
        )
        exceeds_border = np.zeros((*self.features.shape, len(feature_matrix)), bool)
        for feature_index, column in enumerate(columns):
            split_mask = self.features == feature_index
            exceeds_border[split_mask] = column > self.borders[split_mask][:, None]
        for level, split_results in enumerate(exceeds_border):
            leaf_indices += split_results.view(np.uint8) * leaf_indices.dtype.type(
                2**level
            )
        return leaf_indices

    def values(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the raw prediction for each row: the bias plus one leaf value per tree."""
        total = np.zeros(len(feature_matrix))
        for leaf_values, leaf_indices in zip(
            self.leaves, self.leaves_reached(feature_matrix)
        ):
            total += leaf_values.take(leaf_indices)
        return self.bias + total

    def stored_trees(self, leaf_values: Column) -> Column:
        """Serialize this model's splits to the storage schema with new `leaf_values`, a flat array in tree order."""
        num_leaves = self.leaves.shape[1]
        tree_splits = [
            [
                {"feature": MODEL_FEATURES[feature_index], "border": border}
                for feature_index, border in zip(*tree)
            ]
            for tree in zip(self.features.T, self.borders.T)
        ]

        def build_tree_struct(splits: Column, tree: Column) -> Column:
            return F.struct(
                splits.alias("splits"),
                F.slice(leaf_values, tree * num_leaves + 1, num_leaves).alias("leaves"),
            )

        splits_schema = "array<array<struct<feature: string, border: double>>>"
        return F.transform(
            F.from_json(F.lit(json.dumps(tree_splits)), splits_schema),
            build_tree_struct,
        )


def read_models(stored_models: DataFrame) -> dict[int, TreeModel | None]:
    """Collect each store's model to the driver, or None if invalid. The result size is bounded by the store count."""
    return {
        row["store_id"]: TreeModel.parse(row["bias"], row["trees"])
        for row in stored_models.toArrow().to_pylist()
    }


def predict_units(models: Mapping[int, TreeModel]) -> Column:
    """Score each row's `MODEL_FEATURES` with its store's model. Predictions below `ZERO_TOLERANCE` become 0.

    This uses a UDF because a native column expression would require joining a copy of the store's trees to every row.
    """

    @F.arrow_udf("double")
    def predict(store_ids: pa.Array, features: pa.Array) -> pa.Array:
        store_ids_np = store_ids.to_numpy()
        feature_matrix = np.column_stack(
            [feature.to_numpy(zero_copy_only=False) for feature in features.flatten()]
        )
        predictions = np.zeros(len(store_ids_np))
        for store_id in np.unique(store_ids_np):
            predictions[store_ids_np == store_id] = models[store_id].values(
                feature_matrix[store_ids_np == store_id]
            )
        return pa.array(np.where(predictions < ZERO_TOLERANCE, 0, predictions))

    return predict(
        "store_id",
        F.struct(*(F.col(name).cast("double").alias(name) for name in MODEL_FEATURES)),
    )


def _is_valid_tree(tree: dict | None) -> bool:
    if tree is None or tree["splits"] is None or tree["leaves"] is None:
        return False
    splits, leaves = tree["splits"], tree["leaves"]
    has_valid_splits = all(
        split and split["feature"] in MODEL_FEATURES and split["border"] is not None
        for split in splits
    )
    return has_valid_splits and None not in leaves and len(leaves) == 2 ** len(splits)
