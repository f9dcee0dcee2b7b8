"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import double_array
from skyledger.operators.batches import descend, to_matrix, to_tensor
from skyledger.operators.dedupe import top_per_group
from skyledger.operators.splits import SEED, seeded_hash, sample_rows
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import spread
from skyledger.sources.store import Version

_TREE_SCHEMA = (
    "tree int, axes array<bigint>, cuts array<double>, path_lengths array<double>"
)


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees stored in heap order, with a path length for each leaf."""

    features: list[str]
    sample_size: int
    trees: list[dict[str, list]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        key: str,
        num_trees: int = 100,
        sample_size: int = 256,
        seed: int = SEED,
    ) -> "IsolationForest":
        """Sample a uniform pool in one scan, then fit each tree on its own subsample on the executors."""
        pool = materialize(
            sample_rows(df.select(key, *features), [key], num_trees * sample_size, seed)
        )
        pool_size = pool.count()
        rows_per_tree = min(sample_size, pool_size)
        sample_key = F.pmod(seeded_hash([key, "tree"], seed), F.lit(2**53)) / 2**53
        # Prefilter to keep the sort small, oversampling so that in practice every tree gets enough rows.
        candidates = pool.withColumn(
            "tree", F.explode(F.sequence(F.lit(1), F.lit(num_trees)))
        )
        samples = top_per_group(
            candidates.filter(sample_key * pool_size < 2 * rows_per_tree + 64),
            ["tree"],
            [sample_key, key],
            rows_per_tree,
            "place",
        )

        def fit_tree(group_key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
            rng = np.random.default_rng([seed, group_key[0].as_py()])
            tree = _build_tree(
                to_matrix(sample, features), _max_tree_depth(rows_per_tree), rng
            )
            return pa.table(
                {
                    "tree": pa.array(group_key),
                    **{field: [values] for field, values in tree.items()},
                }
            )

        trees = (
            spread(samples, "tree")
            .groupBy("tree")
            .applyInArrow(fit_tree, _TREE_SCHEMA)
            .toArrow()
        )
        return cls(
            list(features),
            rows_per_tree,
            trees.sort_by("tree").drop_columns("tree").to_pylist(),
        )

    def score(self) -> Column:
        """Return the anomaly score from 0 to 1 (higher is more anomalous), or null if fitted on no rows."""
        if not self.trees:
            return F.lit(None).cast("double")
        max_depth = _max_tree_depth(self.sample_size)
        num_features = len(self.features)
        trees = [
            {field: np.array(values) for field, values in tree.items()}
            for tree in self.trees
        ]
        expected_total = len(trees) * max(_mean_path_length(self.sample_size), 1.0)

        @F.arrow_udf("double")
        def anomaly_score(feature_vectors: pa.Array) -> pa.Array:
            points = to_tensor(feature_vectors, num_features)
            total = sum(
                tree["path_lengths"][
                    descend(points, tree["axes"], tree["cuts"], max_depth)
                ]
                for tree in trees
            )
            return pa.array(2.0 ** (-total / expected_total))

        return anomaly_score(double_array(self.features))

    def save(self, bundle: Version) -> None:
        bundle.write_document("forest", vars(self))

    @classmethod
    def load(cls, bundle: Version) -> "IsolationForest":
        return cls(**bundle.document("forest"))


def _max_tree_depth(sample_size: int) -> int:
    return math.ceil(math.log2(max(sample_size, 2)))


def _mean_path_length(num_rows: int) -> float:
    """Return the expected path length to isolate one of ``num_rows`` rows in a random tree."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _build_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build one isolation tree. Unsplit nodes keep the maximum threshold, which routes their rows left to a leaf."""
    num_leaves = 2**max_depth
    axes = np.zeros(num_leaves, np.int64)
    thresholds = np.full(num_leaves, np.finfo(float).max)
    path_lengths = np.zeros(num_leaves)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_axes = np.flatnonzero((low < high) & np.isfinite(high - low))
        if depth == max_depth or not len(splittable_axes):
            path_lengths[(node << (max_depth - depth)) - num_leaves] = (
                depth + _mean_path_length(len(points))
            )
            continue
        axis = axes[node] = splittable_axes[rng.integers(len(splittable_axes))]
        thresholds[node] = min(
            rng.uniform(low[axis], high[axis]), np.nextafter(high[axis], -np.inf)
        )
        right_mask = points[:, axis] > thresholds[node]
        stack += [
            (2 * node, depth + 1, points[~right_mask]),
            (2 * node + 1, depth + 1, points[right_mask]),
        ]
    return {"axes": axes, "cuts": thresholds, "path_lengths": path_lengths}
