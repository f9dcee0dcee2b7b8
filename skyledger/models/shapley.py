"""Exact SHAP values for tree ensembles, using the path-dependent formulation of Lundberg et al. (2020).

Along the path to a leaf, a feature in the coalition either passes or fails its split conditions, while any
other feature is weighted by the fraction of training rows that took that path. A leaf's contribution to each
feature therefore depends only on which of its few path features fail, and can be precomputed (Yang, 2021).
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from skyledger.functions.columns import double_array
from skyledger.models.binned_trees import BinnedTrees
from skyledger.models.trees import TreeModel
from skyledger.operators.batches import cache_per_worker, to_lists, to_tensor
from skyledger.sources.store import Version

#: Per-worker cache limit for leaf lookup tables, in bytes. Tables that do not fit are rebuilt for each batch.
MAX_TABLE_BYTES = 256 * 2**20

_ROWS_PER_BATCH = 100_000
_ROWS_PER_PATTERN = 4


class Node(NamedTuple):
    """A decision tree node. Values at or below ``threshold`` go to ``left``, which is negative for a leaf."""

    value: float
    rows: float
    feature: int
    threshold: float | None
    left: int
    right: int


def load_boosted_trees(model: TreeModel, bundle: Version) -> list[dict[int, Node]]:
    """Load each saved boosted tree as a dict of nodes keyed by ID (the root is 0), with tree weights applied."""
    if isinstance(model.ensemble, BinnedTrees):
        nodes = map(model.ensemble.nodes, range(len(model.ensemble.values)))
        return [{number: Node(*node) for number, *node in tree} for tree in nodes]
    weights = model.ensemble.treeWeights
    nodes_df = bundle.spark.read.parquet(f"{bundle.path}/ensemble/data").select(
        "treeID", "nodeData.*"
    )
    fields = [
        "impurityStats[0]",
        "split.featureIndex",
        "get(split.leftCategoriesOrThreshold, 0)",
        "leftChild",
        "rightChild",
    ]
    columns = (
        nodes_df.selectExpr("treeID", "id", "prediction", *fields)
        .toArrow()
        .to_pydict()
        .values()
    )
    trees: list[dict[int, Node]] = [{} for _ in weights]
    for tree_id, node_id, value, *rest in zip(*columns):
        trees[tree_id][node_id] = Node(weights[tree_id] * value, *rest)
    return trees


def compute_shap_values(
    model: TreeModel,
    trees: list[dict[int, Node]],
    df: DataFrame,
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return ``keep_columns`` plus ``base_value`` and per-feature ``attributions``, which sum to the prediction."""
    keep_columns, num_features = list(keep_columns), len(model.features)
    plain_trees = [
        {number: tuple(node) for number, node in tree.items()} for tree in trees
    ]
    get_explainer = cache_per_worker(df.sparkSession, TreeExplainer, plain_trees)

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            base_value, shap_values = get_explainer().shapley_values(
                to_tensor(batch["_inputs"], num_features)
            )
            output_batch = batch.select(keep_columns).append_column(
                "base_value", pa.array(np.full(batch.num_rows, base_value))
            )
            yield output_batch.append_column("attributions", to_lists(shap_values))

    shap_fields = [
        StructField("base_value", DoubleType()),
        StructField("attributions", ArrayType(DoubleType())),
    ]
    schema = StructType([*df.select(*keep_columns).schema, *shap_fields])
    return df.select(
        *keep_columns, double_array(model.inputs()).alias("_inputs")
    ).mapInArrow(explain_partition, schema)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BATCH:
            combined, buffer = pa.concat_batches(buffer), []
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _get_subtree_splits(
    tree: dict[int, Node], number: int = 0
) -> dict[int, tuple[int, ...]]:
    """Map node ``number`` and each of its descendants to the IDs of the split nodes in its subtree."""
    node = tree[number]
    if node.left < 0:
        return {number: ()}
    subtree_splits = _get_subtree_splits(tree, node.left) | _get_subtree_splits(
        tree, node.right
    )
    return subtree_splits | {
        number: (number, *subtree_splits[node.left], *subtree_splits[node.right])
    }


class TreeExplainer:
    """SHAP explainer for a tree ensemble. Caches leaf lookup tables, which depend only on the model."""

    def __init__(
        self, trees: Sequence[dict[int, tuple]], max_table_bytes: int = MAX_TABLE_BYTES
    ):
        self._trees = [
            {number: Node(*node) for number, node in tree.items()} for tree in trees
        ]
        self._splits = list(map(_get_subtree_splits, self._trees))
        self._rules: dict[int, tuple[np.ndarray, ...]] = {}
        self._tables: dict[tuple[int, int], np.ndarray] = {}
        self._spare_bytes = max_table_bytes

    def shapley_values(self, inputs: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the base value (mean prediction) and the per-feature SHAP values for each row of ``inputs``."""
        columns = np.ascontiguousarray(inputs.T)
        base_value = 0.0
        shap_values = np.zeros_like(columns)
        empty_mask = np.zeros(len(inputs), np.uint32)
        for tree_id, tree in enumerate(self._trees):

            def goes_left(number: int) -> np.ndarray:
                return columns[tree[number].feature] <= tree[number].threshold

            base_value += self._add_below(
                tree_id, 0, {}, empty_mask, goes_left, list(shap_values)
            )
        return base_value, shap_values.T

    def _add_below(
        self,
        tree_id: int,
        number: int,
        cover_ratios: dict[int, float],
        failed_mask: np.ndarray,
        goes_left: Callable[[int], np.ndarray],
        shap_values: list[np.ndarray] | dict[int, np.ndarray],
    ) -> float:
        """Add a subtree's leaf contributions to ``shap_values`` and return its contribution to the base value.

        For each feature on the path to the node, ``cover_ratios`` holds the fraction of training rows that
        pass its splits, and ``failed_mask`` has a bit that is set for input rows that fail any of them.
        """
        tree = self._trees[tree_id]
        node = tree[number]
        splits = self._splits[tree_id][number]
        if node.left < 0:
            ratios = np.array(list(cover_ratios.values()))
            patterns = failed_mask.astype(np.intp)
            for feature, table in zip(
                cover_ratios, self._table((tree_id, number), node.value, ratios)
            ):
                shap_values[feature] += table.take(patterns)
            return node.value * ratios.prod()
        if _ROWS_PER_PATTERN << (len(cover_ratios) + len(splits)) <= len(failed_mask):
            # Rows far outnumber this subtree's decision patterns, so explain each pattern once and look up the rows.
            all_patterns = np.arange(
                2 ** (len(cover_ratios) + len(splits)), dtype=np.uint32
            )
            bits = count(len(cover_ratios))
            split_bits = dict(zip(splits, bits))
            tables = defaultdict(lambda: np.zeros(len(all_patterns)))
            decisions = {
                split: all_patterns >> bit & 1 == 1 for split, bit in split_bits.items()
            }
            base_value = self._add_below(
                tree_id,
                number,
                cover_ratios,
                all_patterns % 2 ** len(cover_ratios),
                decisions.get,
                tables,
            )
            row_masks = sum(
                (
                    goes_left(split) * np.uint32(1 << bit)
                    for split, bit in split_bits.items()
                ),
                failed_mask,
            )
            patterns = row_masks.astype(np.intp)
            for feature, table in tables.items():
                shap_values[feature] += table.take(patterns)
            return base_value
        base_value, is_left = 0.0, goes_left(number)
        for child, fails_split in ((node.right, is_left), (node.left, ~is_left)):
            child_ratios = {
                **cover_ratios,
                node.feature: cover_ratios.get(node.feature, 1.0)
                * tree[child].rows
                / node.rows,
            }
            bit = np.uint32(1 << list(child_ratios).index(node.feature))
            base_value += self._add_below(
                tree_id,
                child,
                child_ratios,
                failed_mask | fails_split * bit,
                goes_left,
                shap_values,
            )
        return base_value

    def _table(
        self, leaf_key: tuple[int, int], leaf_value: float, cover_ratios: np.ndarray
    ) -> np.ndarray:
        if leaf_key in self._tables:
            return self._tables[leaf_key]
        if len(cover_ratios) not in self._rules:
            self._rules[len(cover_ratios)] = _build_quadrature_rule(len(cover_ratios))
        table = leaf_value * _build_leaf_table(
            cover_ratios, *self._rules[len(cover_ratios)]
        )
        if table.nbytes <= self._spare_bytes:
            self._tables[leaf_key] = table
            self._spare_bytes -= table.nbytes
        return table


def _build_quadrature_rule(
    num_features: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all pass/fail patterns, and Gauss-Legendre points and weights on [0, 1] exact for ``num_features``."""
    pass_patterns = 1.0 - (
        np.arange(2**num_features) >> np.arange(num_features)[:, None] & 1
    )
    points, weights = np.polynomial.legendre.leggauss(max(1, (num_features + 1) // 2))
    return pass_patterns, (points[:, None, None] + 1) / 2, weights[:, None, None] / 2


def _build_leaf_table(
    cover_ratios: np.ndarray,
    pass_patterns: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return marginal contributions per feature and pattern, averaged over other features' inclusion probability."""
    contributions = pass_patterns - cover_ratios[:, None]
    factors = cover_ratios[:, None] + points * contributions
    return contributions * (
        weights * factors.prod(axis=1, keepdims=True) / factors
    ).sum(axis=0)
