"""Tests that approximate results stay within their documented error bounds."""

import bisect
import collections
import random

import pytest

from giftatlas.operators.set_similarity import find_similar_sets, drop_size_outliers
from giftatlas.plans import estimates
from giftatlas.plans.estimates.sketches import QUANTILES
from tests.helpers import collect_rows


@pytest.fixture(params=["medium", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_donors(spark, tables):
    expected = tables.sql(
        """SELECT recipient_id, count(*), count(DISTINCT person_key) FILTER (cycle = 2018),
            count(DISTINCT person_key) FILTER (cycle = 2020), count(DISTINCT person_key)
        FROM gift_rows WHERE person_key NOTNULL AND recipient_id NOTNULL GROUP BY 1 ORDER BY 1"""
    )
    actual = sorted(collect_rows(estimates.approx_distinct_donors(spark, tables.path)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_gift_quantiles(spark, tables):
    groups = tables.sql(
        "SELECT cycle, recipient_id, list(amount ORDER BY amount) FROM gift_rows "
        "WHERE amount > 0 AND recipient_id NOTNULL GROUP BY ALL ORDER BY ALL"
    )
    actual = sorted(collect_rows(estimates.approx_gift_quantiles(spark, tables.path)))
    assert [row[:4] for row in actual] == [
        (*group_key, len(amounts), amounts[-1]) for *group_key, amounts in groups
    ]
    for row, (_, _, amounts) in zip(actual, groups):
        assert list(row[4:]) == sorted(row[4:])
        rank_tolerance = 0.002 * len(amounts) + 1
        for value, quantile in zip(row[4:], QUANTILES.values()):
            min_rank = amounts.index(value) + 1
            max_rank = bisect.bisect_right(amounts, value)
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


def test_frequent_employers(spark, tables):
    result_df = estimates.approx_frequent_employers(spark, tables.path)
    actual = {(cycle, firm): counts for cycle, firm, *counts in collect_rows(result_df)}
    exact_counts_sql = """SELECT cycle, firm, count(*), sum(count(*)) OVER (PARTITION BY cycle)
        FROM gift_rows WHERE firm NOTNULL GROUP BY 1, 2"""
    for cycle, firm, row_count, cycle_row_count in tables.sql(exact_counts_sql):
        if (cycle, firm) in actual:
            assert row_count >= 0.004 * cycle_row_count
            assert actual.pop((cycle, firm)) == [
                pytest.approx(row_count, abs=0.001 * cycle_row_count),
                cycle_row_count,
            ]
        else:
            assert row_count < 0.005 * cycle_row_count
    assert not actual


def check_pairs_and_get_recall(pairs, queries, candidates, k=5):
    """Assert that every pair is a valid match and return recall, counting at most `k` matches per query."""

    def jaccard(a, b):
        return len(a & b) / len(a | b)

    assert len({pair[:2] for pair in pairs}) == len(pairs)
    assert max(collections.Counter(pair[0] for pair in pairs).values()) <= k
    for query_id, candidate_id, similarity in pairs:
        assert similarity == jaccard(queries[query_id], candidates[candidate_id]) >= 0.5
    return len(pairs) / sum(
        min(k, sum(jaccard(a, b) >= 0.5 for b in candidates.values()))
        for a in queries.values()
    )


def test_lookalike_donors(spark, tables):
    people = tables.sql("""SELECT person_key, list(DISTINCT recipient_id) AS slate,
            person_key IN (SELECT person_key FROM keyed_donations)
        FROM support_rows WHERE cycle = 2020 GROUP BY 1 HAVING len(slate) >= 3""")
    supporters = {
        key: set(recipient_ids)
        for key, recipient_ids, has_donated in people
        if has_donated
    }
    prospects = {
        key: set(recipient_ids)
        for key, recipient_ids, has_donated in people
        if not has_donated
    }
    assert (
        check_pairs_and_get_recall(
            collect_rows(estimates.approx_lookalike_donors(spark, tables.path)),
            supporters,
            prospects,
        )
        == 1
    )


def test_drops_only_large_sets_with_no_similarly_sized_set(spark, as_if_large):
    sizes = {
        "giant": 1000,
        "wide": 200,
        "half as wide": 100,
        "lone": 40,
        "small": 3,
        "tiny": 2,
    }
    rows = [(name, item) for name, size in sizes.items() for item in range(size)] + [
        ("tiny", 0)
    ] * 500
    filtered_df = drop_size_outliers(
        spark.createDataFrame(rows, "name string, item int"), "name", threshold=0.5
    )
    assert set(collect_rows(filtered_df)) == {
        row for row in rows if row[0] not in ("giant", "lone")
    }


def test_similar_sets_have_full_recall_with_oversized_buckets(spark):
    rng = random.Random(8)
    queries, candidates = (
        {
            set_id: set(rng.sample(range(22), rng.randint(3, 8)))
            for set_id in range(size)
        }
        for size in (80, 500)
    )
    input_dfs = (
        spark.createDataFrame(
            [(set_id, sorted(items)) for set_id, items in side.items()],
            "id int, items array<int>",
        )
        for side in (queries, candidates)
    )
    assert (
        check_pairs_and_get_recall(
            collect_rows(
                find_similar_sets(*input_dfs, k=5, threshold=0.5, offers_per_bucket=5)
            ),
            queries,
            candidates,
        )
        == 1
    )
