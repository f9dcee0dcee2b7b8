import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import recipe
from skyledger.llm.documents import read_documents, word_count
from skyledger.llm.jobs import source_mixture
from skyledger.llm.mixing import Level, allocate_leaf_budgets, mix_sources
from skyledger.sources.tables import local_table
from tests.llm.corpus import documents, collect_sorted_tuples

TREE = [
    Level("domain", {"web": 3, "books": 1, "spam": 0}),
    Level("lang", {"en": 2, "books/en": 1}),
    Level("source"),
]
LEVELS = [Level("lang", {"en": 3}), Level("source")]


def compute_budgets(spark, tokens, **options):
    rows = [(path.split("/"), count) for path, count in tokens.items()]
    budgets_df = allocate_leaf_budgets(
        local_table(spark, rows, "path array<string>, tokens bigint"), TREE, **options
    )
    budget_by_path = {"/".join(row.path): row.budget for row in budgets_df.collect()}
    return [budget_by_path[path] for path in tokens]


@pytest.mark.parametrize(
    ("tokens", "options", "expected"),
    [
        ([900] * 6, {}, [300, 300, 300, 150, 150, 0]),
        ([100, 900, 900, 900, 900, 900], {}, [100, 500, 300, 150, 150, 0]),
        ([100, 200, 900, 900, 900, 900], {}, [100, 200, 600, 150, 150, 0]),
        ([100, 200, 300, 900, 50, 900], {}, [100, 200, 300, 550, 50, 0]),
        (
            [100, 200, 300, 900, 50, 900],
            {"max_epochs": 2},
            [200, 400, 300, 200, 100, 0],
        ),
        ([10, 20, 0, 40, 50, 900], {}, [10, 20, 0, 40, 50, 0]),
    ],
    ids=[
        "plenty",
        "source short",
        "language short",
        "domain short",
        "second epoch",
        "all short",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, tokens, options, expected
):
    paths = [
        "web/en/a",
        "web/en/b",
        "web/fr/a",
        "books/en/c",
        "books/fr/c",
        "spam/en/d",
    ]
    assert (
        compute_budgets(spark, dict(zip(paths, tokens)), total_tokens=1200, **options)
        == expected
    )


def test_integer_budgets_sum_to_total(spark):
    assert sorted(
        compute_budgets(
            spark, {f"web/en/{name}": 100 for name in "abc"}, corpus_share=1 / 3
        )
    ) == [33, 33, 34]


def test_water_filling_applies_same_cap_to_many_siblings(either_spark):
    rng = random.Random(3)
    tokens = {
        f"web/en/host{i}": rng.choice([0, 7, rng.randint(1, 400)])
        for i in range(20_000)
    }
    budgets = compute_budgets(either_spark, tokens, total_tokens=777_777)
    cap = max(
        cap
        for cap in range(400)
        if sum(min(count, cap) for count in tokens.values()) <= 777_777
    )
    assert sum(budgets) == 777_777
    assert all(
        min(count, cap) <= budget <= min(count, cap + 1)
        for count, budget in zip(tokens.values(), budgets)
    )


def test_budgets_match_greedy_per_token_allocation(spark):
    rng, allocated = random.Random(8), Counter()
    paths = [
        (domain, lang, source)
        for domain in ("web", "books", "news")
        for lang in ("en", "fr")
        for source in "abc"
    ]
    tokens = {path: rng.choice([0, 30, 200, 3_000]) for path in paths}

    def allocation_key(node):
        weights = TREE[len(node) - 1].weights
        return (allocated[node] + 0.5) / weights.get(
            "/".join(node), weights.get(node[-1], 1)
        ), node

    for _ in range(6_000):
        eligible_branches = [
            [path[:1], path[:2], path]
            for path in paths
            if allocated[path] < tokens[path]
        ]
        allocated.update(
            min(eligible_branches, key=lambda nodes: list(map(allocation_key, nodes)))
        )
    budgets = compute_budgets(
        spark,
        {"/".join(path): count for path, count in tokens.items()},
        total_tokens=6_000,
    )
    assert budgets == pytest.approx([allocated[path] for path in paths], abs=1)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Level("lang", {"en": -1})


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    leaves = (
        [("en", "hot")] * 600
        + [("en", "small")] * 20
        + [("fr", "a")] * 70
        + [(None, None)] * 200
    )
    return [
        (doc_id, "w " * rng.randint(1, 60), *leaf) for doc_id, leaf in enumerate(leaves)
    ]


def test_each_leaf_samples_prefix_of_shuffled_epochs_closest_to_budget(
    either_spark, rows
):
    docs = documents(either_spark, rows)
    mixture = mix_sources(
        docs,
        LEVELS,
        total_tokens=15_000,
        max_epochs=3,
        tokens=word_count("text"),
        seed=9,
    ).collect()
    leaf_budget = {(row.lang, row.source): row.leaf_budget for row in mixture}
    assert (
        sum(leaf_budget.values()) == 15_000
        and leaf_budget["fr", "a"] == leaf_budget[None, None] == 3000
    )

    sort_key = "shiftrightunsigned(xxhash64(9, epoch, doc_id, xxhash64(text)), 2)"
    shuffled_rows = (
        docs.selectExpr("*", "explode(sequence(0L, 2L)) AS epoch")
        .orderBy("epoch", F.expr(sort_key))
        .collect()
    )
    cumulative_tokens, expected = Counter(), set()
    for row in shuffled_rows:
        leaf = (row.lang, row.source)
        tokens = len(row.text.split())
        if cumulative_tokens[leaf] + tokens / 2 <= leaf_budget[leaf]:
            expected.add((row.doc_id, row.epoch, tokens))
        cumulative_tokens[leaf] += tokens
    assert sorted((row.doc_id, row.epoch, row.n_tokens) for row in mixture) == sorted(
        expected
    )


def test_sample_depends_on_seed_not_partitioning(spark, rows):
    def sample_mixture(num_partitions, seed):
        docs = documents(spark, rows).repartition(num_partitions)
        return collect_sorted_tuples(
            mix_sources(
                docs, LEVELS, corpus_share=0.3, tokens=F.col("n_chars"), seed=seed
            )
        )

    assert (
        sample_mixture(1, seed=1)
        == sample_mixture(5, seed=1)
        != sample_mixture(5, seed=2)
    )


def test_default_mixture_matches_domain_weights(spark, data_dir):
    tokens = dict(
        source_mixture(spark, data_dir).groupBy("domain").sum("n_tokens").collect()
    )
    shares = {name: count / sum(tokens.values()) for name, count in tokens.items()}
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.02)


def test_token_shares_match_language_weights_with_unsegmented_language(
    spark, data_dir, word_tokenizer
):
    rng = random.Random(1)
    weights = {"en": 0.4, "de": 0.1, "es": 0.1, "fr": 0.1, "zh": 0.3}
    # Generate synthetic Chinese text from a small vocabulary.
    words = "山谷 里的 气象站 每天 清晨 记录 风速 和 温度 据说 今年 的 变化 比 往年 更大 。".split()
    chinese_rows = [
        (-n, "".join(rng.choices(words, k=100)), "zh") for n in range(1, 600)
    ]
    docs = read_documents(spark, data_dir).union(documents(spark, chinese_rows))
    mixture = mix_sources(
        docs, [Level("lang", weights)], total_tokens=600_000
    ).collect()
    tokens_by_lang = Counter()
    encoded = Tokenizer.from_str(word_tokenizer).encode_batch(
        [row.text for row in mixture], add_special_tokens=False
    )
    for row, tokens in zip(mixture, encoded):
        tokens_by_lang[row.lang] += len(tokens)
    assert {
        lang: count / tokens_by_lang.total() for lang, count in tokens_by_lang.items()
    } == pytest.approx(weights, abs=0.02)
