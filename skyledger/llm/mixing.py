"""Sample a corpus to hierarchical target weights (e.g. domain, language, source) using only DataFrame functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import (
    KEY_COLUMNS,
    estimate_tokens,
    key_columns,
    unpack_row,
    pack_row,
)
from skyledger.operators.joins import lookup_join
from skyledger.operators.ranking import with_offsets
from skyledger.sources.scratch import materialize

_DRAW_BITS = 62


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the column identifying a row's node, and node weights relative to siblings.

    Weights are looked up by full path, such as ``"web/en"``, then by node name, and fall back
    to ``default_weight``. A weight of 0 excludes the node and its entire subtree.
    """

    node: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        default = F.lit(float(self.default_weight))
        if not self.weights:
            return default
        weight_map = F.create_map(
            *[
                F.lit(part)
                for name, value in self.weights.items()
                for part in (name, float(value))
            ]
        )
        return F.coalesce(
            weight_map[F.array_join(path, "/")],
            weight_map[F.element_at(path, -1)],
            default,
        )


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    *,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 1,
    tokens: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``epoch`` (0-based), ``n_tokens`` and ``leaf_budget``.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the corpus. ``tokens`` is the per-row
    token count and defaults to ``estimate_tokens``. ``allocate_leaf_budgets`` splits the budget across leaves.
    Each leaf repeats its rows in epochs, each in a pseudorandom order derived from ``seed``, and contributes
    the prefix closest to its budget. Texts are never truncated or sorted, and are not shuffled as long as
    the leaf table is small enough to broadcast.

    Null node names become empty strings. Rows with null or zero tokens use no budget and are sampled
    normally, but a leaf with no tokens contributes no rows. Null ids are also sampled, and rows with the
    same id and text are selected or dropped together. Empty input returns no rows. Other columns pass
    through; existing columns with any of the three new names are overwritten.
    """
    nodes = [
        F.col(level.node) if isinstance(level.node, str) else level.node
        for level in levels
    ]
    path = F.array(*[F.coalesce(node.cast("string"), F.lit("")) for node in nodes])
    token_count = (
        estimate_tokens("text")
        if tokens is None
        else F.greatest(tokens.cast("bigint"), F.lit(0))
    )
    rows = docs.select(
        pack_row(), *key_columns(), path.alias("path"), token_count.alias("tokens")
    )

    doc_sizes = materialize(rows.drop("row"))
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("rows")
        )
    )
    budgets = allocate_leaf_budgets(
        leaves,
        levels,
        total_tokens=total_tokens,
        corpus_share=corpus_share,
        max_epochs=max_epochs,
    )
    plans = materialize(
        leaves.join(budgets.filter("budget > 0"), "path").selectExpr(
            "path",
            "budget",
            "budget div tokens AS epochs",
            "budget % tokens AS rest",
            "ceil(sqrt(rows)) AS slices",
        )
    )

    # Full epochs include every row, so only the final partial epoch needs a sampling order.
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "epochs", *KEY_COLUMNS), 64 - _DRAW_BITS
    )
    cutoffs = _compute_sampling_cutoffs(
        lookup_join(doc_sizes, plans, ["path"], "doc_rank", "inner").withColumn(
            "draw", sample_hash
        )
    )
    rows_with_plan = lookup_join(
        rows,
        materialize(plans.join(cutoffs, "path", "left")),
        ["path"],
        "doc_rank",
        "inner",
    )
    num_copies = F.col("epochs") + F.when(sample_hash < F.col("cut"), 1).otherwise(0)
    epochs = F.posexplode(F.array_repeat("budget", num_copies.cast("int"))).alias(
        "epoch", "budget"
    )
    sampled = rows_with_plan.select("row", "tokens", epochs)
    return unpack_row(
        sampled,
        epoch=F.col("epoch"),
        n_tokens=F.col("tokens"),
        leaf_budget=F.col("budget"),
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[Level],
    *,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: int = 1,
) -> DataFrame:
    """Return each leaf's ``path`` and integer token ``budget``, given its ``path`` and ``tokens``.

    A leaf's capacity is its token count times ``max_epochs``. Capacities are summed bottom-up and budgets
    are allocated top-down by weight. A node's excess is redistributed to its siblings, and to an ancestor's
    siblings only once that ancestor's subtree is exhausted. The overall budget is capped at total capacity.
    """
    weights = [
        level.weight(F.slice("path", 1, depth)) for depth, level in enumerate(levels, 1)
    ]
    capacity = F.when(
        F.array_min(F.array(*weights)) > 0, F.col("tokens") * max_epochs
    ).otherwise(0)
    leaves = leaves.select("path", "tokens", capacity.alias("capacity"))

    def aggregate_to_depth(depth: int) -> DataFrame:
        subtrees = leaves.groupBy(F.slice("path", 1, depth).alias("path"))
        return subtrees.agg(
            F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity")
        )

    target_tokens = (
        F.round(F.col("tokens") * corpus_share).cast("bigint")
        if total_tokens is None
        else F.lit(total_tokens)
    )
    total_budget = F.least("capacity", target_tokens)
    shares = aggregate_to_depth(0).select(
        "path", total_budget.alias("overall"), total_budget.alias("share")
    )
    for depth, weight in enumerate(weights, 1):
        children = aggregate_to_depth(depth).withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": weight}
        )
        shares = _allocate_shares(children, shares.withColumnRenamed("path", "parent"))
    return _round_shares(shares)


def _allocate_shares(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Allocate each child's ``share`` by water-filling: equal tokens per unit weight, capped at its capacity."""
    with_rates = lookup_join(
        children,
        materialize(_compute_fill_rates(children, parents)),
        ["parent"],
        "path",
        "inner",
    )
    return with_rates.selectExpr(
        "path", "capacity", "overall", "least(capacity, weight * rate) AS share"
    )


def _round_shares(shares: DataFrame) -> DataFrame:
    """Round leaf shares down, then distribute the rest of the ``overall`` budget by the largest remainder method."""
    floored = shares.selectExpr(
        "path", "capacity", "overall", "floor(share) AS whole", "share % 1 AS remainder"
    )
    ranked = with_offsets(
        floored, [F.desc("remainder"), "path"], group_sums={"given": "whole"}
    )
    return ranked.selectExpr(
        "path",
        "least(capacity, whole + IF(preceding < overall - given, 1, 0)) AS budget",
    )


def _compute_fill_rates(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Compute the ``rate``, in tokens per unit weight, at which each parent's children consume its ``share``.

    Children that saturate at the same rate are aggregated first. Having n distinct capacities requires about
    n * n / 2 tokens, so the window sorts few rows regardless of the number of children.
    """
    by_saturation_rate = children.groupBy(
        "parent", F.try_divide("capacity", "weight").alias("dry_at")
    )
    totals = by_saturation_rate.agg(
        F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight")
    )
    totals = totals.join(parents.select("parent", "overall", "share"), "parent")
    parent_window = Window.partitionBy("parent")
    preceding_capacity = F.sum("capacity").over(
        parent_window.orderBy("dry_at")
    ) - F.col("capacity")
    # Each candidate rate assumes that only the preceding children are saturated; the actual rate is the maximum.
    rate = F.try_divide(
        F.col("share") - preceding_capacity,
        F.sum("weight").over(parent_window.orderBy(F.desc("dry_at"))),
    )
    return (
        totals.withColumn("rate", rate)
        .groupBy("parent", "overall")
        .agg(F.max("rate").alias("rate"))
    )


def _compute_sampling_cutoffs(hashed_rows: DataFrame) -> DataFrame:
    """Compute each leaf's hash cutoff (``cut``) so that the rows below it fill the remaining budget (``rest``).

    A leaf's n rows are first aggregated into sqrt(n) hash range buckets, and then only the bucket containing
    the budget boundary is sorted. No task sorts more than about sqrt(n) of the leaf's rows.
    """
    bucketed = hashed_rows.filter("rest > 0").withColumn(
        "slice", F.expr(f"draw div ({2**_DRAW_BITS} div slices)")
    )
    boundary_buckets = _find_budget_boundary(bucketed, "slice").select(
        "path", "slice", "rest"
    )
    boundary_hashes = _find_budget_boundary(
        bucketed.drop("rest").join(boundary_buckets, ["path", "slice"]), "draw"
    )
    return boundary_hashes.selectExpr(
        "path", "draw + IF(2 * rest >= tokens, 1, 0) AS cut"
    )


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Return the ``order_col`` value that exhausts each leaf's ``rest``, its token count and the budget left for it."""
    totals = df.groupBy("path", "rest", order_col).agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("tokens")
    return totals.withColumn("rest", F.col("rest") - preceding_tokens).filter(
        "rest BETWEEN 1 AND tokens"
    )
