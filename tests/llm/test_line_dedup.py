import random
from collections import defaultdict

from pyspark.sql import functions as F

from skyledger.llm.line_dedup import (
    hash_lines,
    merge_sketches,
    remove_boilerplate,
    build_site_sketches,
)
from tests.llm.corpus import documents, sort_rows, collect_sorted_tuples


def test_removes_only_lines_reaching_min_sites(either_spark):
    rows = [
        (1, "Accept cookies\nfirst\n\nown menu", "en", "a"),
        (2, "own menu\n  Accept cookies\r\nsecond\nAccept cookies", "en", "a"),
        (3, "Accept cookies", "en", "b"),
        (4, "\nown menu\nAccept cookies\n", "en", ""),
        (4, "another text under the same id\nAccept cookies", "en", "b"),
        (None, "own menu\nAccept cookies\naccept cookies", "en", None),
        (6, None, "en", "a"),
        (7, "", "en", "b"),
    ]
    cleaned_df = remove_boilerplate(documents(either_spark, rows), min_sites=3)
    assert collect_sorted_tuples(
        cleaned_df.select("doc_id", "text", "n_lines", "n_lines_removed")
    ) == sort_rows(
        [
            (1, "first\n\nown menu", 4, 1),
            (2, "own menu\nsecond", 4, 2),
            (3, "", 1, 1),
            (4, "\nown menu\n", 4, 1),
            (4, "another text under the same id", 2, 1),
            (None, "own menu\naccept cookies", 3, 1),
            (6, None, 0, 0),
            (7, "", 1, 0),
        ]
    )


def test_boilerplate_removal_matches_brute_force_site_counts(either_spark):
    rng = random.Random(6)
    sites_by_line = defaultdict(set)
    pages = [
        [f"{int(rng.paretovariate(0.4))}{rng.choice(['', ' '])}" for _ in range(n % 7)]
        for n in range(900)
    ]
    rows = [
        (n, "\n".join(page), "en", f"site{n % 3 and rng.randrange(30)}")
        for n, page in enumerate(pages)
    ]
    for page, row in zip(pages, rows):
        for line in page:
            sites_by_line[line.strip()].add(row[3])
    expected = [
        (n, "\n".join(line for line in page if len(sites_by_line[line.strip()]) < 10))
        for n, page in enumerate(pages)
    ]
    assert collect_sorted_tuples(
        remove_boilerplate(documents(either_spark, rows)).select("doc_id", "text")
    ) == sort_rows(expected)


def make_pages_with_shared_lines(spark, site_counts):
    """Build one page per site so that, for each ``n`` in ``site_counts``, the line ``n`` appears on ``n`` sites."""
    pages = [
        "\n".join(str(n) for n in site_counts if site < n)
        for site in range(max(site_counts))
    ]
    return documents(
        spark, [(site, page, "en", f"site{site}") for site, page in enumerate(pages)]
    )


def test_exact_counts_resolve_sketch_errors_near_threshold(spark):
    site_counts = [3, 40, *range(290, 311), 900]
    docs = make_pages_with_shared_lines(spark, site_counts)
    estimates_df = build_site_sketches(hash_lines(docs), 7).select(
        F.hll_sketch_estimate("sites")
    )
    assert sorted(row[0] for row in estimates_df.collect()) != site_counts
    first_page = (
        remove_boilerplate(docs, min_sites=300, sketch_bits=7)
        .filter("doc_id = 0")
        .first()
    )
    assert first_page.text.split("\n") == [str(n) for n in site_counts if n < 300]


def test_merges_sketches_of_overlapping_crawls_without_double_counting(spark):
    lines_df = hash_lines(make_pages_with_shared_lines(spark, [2, 20, 30]))
    sketches_df = build_site_sketches(lines_df.filter("doc_rank < 25")).union(
        build_site_sketches(lines_df.filter("doc_rank > 10"))
    )
    assert collect_sorted_tuples(
        merge_sketches(sketches_df).select(F.hll_sketch_estimate("sites"))
    ) == sort_rows([(2,), (20,), (30,)])
