"""The operators that split hot keys and large groups give the results of their plain forms, and do split."""

import datetime
import itertools
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id, when

from giftatlas.operators.joins import many_to_many_join, salted_join, skew_safe_join
from giftatlas.operators.ordered import (
    collapse_runs,
    with_global_row_number,
    with_running_minimum,
    with_running_total,
    with_range_slices,
)
from giftatlas.operators.skew import SplitWindow, apply_by_key, find_hot_keys, is_small
from giftatlas.plans import audits, donors, report
from giftatlas.sources.readers import read_table
from giftatlas.tuning import HOT_KEY_ROWS, SMALL_TABLE_BYTES, TASK_BYTES, overridden
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    gift,
    get_physical_plan,
    collect_rows,
    write_tables,
)


@pytest.fixture
def lopsided(spark):
    """3000 rows, of which key 0 has more than a third and a few have no key."""
    return spark.range(3000, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 500 END AS key",
        "hash(id) % 50 AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_the_plain_join(spark, lopsided, as_if_large, how):
    right = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id AS payload")
    assert_same_rows(
        salted_join(lopsided, right, ["key"], how), lopsided.join(right, "key", how)
    )


def test_salted_join_matches_keys_of_different_widths(spark, lopsided, as_if_large):
    right = spark.range(500).selectExpr("int(id) AS key")
    assert_same_rows(salted_join(lopsided, right, ["key"]), lopsided.join(right, "key"))


def test_many_to_many_join_equals_the_plain_join(spark, lopsided, as_if_large):
    right = spark.range(200).selectExpr(
        "CASE WHEN id < 20 THEN 0 WHEN id < 90 THEN 1 ELSE id END AS key", "id AS n"
    )
    assert_same_rows(
        many_to_many_join(lopsided, right, ["key"]), lopsided.join(right, "key")
    )


def test_many_to_many_join_spreads_a_key_whose_sides_are_not_hot_on_their_own(spark):
    sides = (
        spark.range(5000, numPartitions=1).selectExpr(
            "sign(id + 1) AS key", f"id AS {side}"
        )
        for side in "ab"
    )
    joined = many_to_many_join(*sides, ["key"])
    loads = [
        load for _, load in collect_rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(loads) == 5000**2 and len(loads) >= 7 and max(loads) < 0.3 * sum(loads)


def test_salted_join_spreads_the_hot_key(spark, lopsided, as_if_large):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = skew_safe_join(lopsided, spark.range(500).toDF("key"), "key")
        loads = [
            load
            for _, load in collect_rows(joined.groupBy(spark_partition_id()).count())
        ]
    assert max(loads) < 1.5 * sum(loads) / 8


def test_a_narrow_view_of_a_large_table_is_not_small(spark, small):
    with overridden(spark, {SMALL_TABLE_BYTES.name: 100_000}):
        assert is_small(read_table(spark, small.path, "committees_2020"))
        assert not is_small(
            read_table(spark, small.path, "contributions_2020").select("sub_id")
        )


def test_slices_follow_the_order_and_split_the_large_group(lopsided, as_if_large):
    sliced = with_range_slices(lopsided, ["key"], ["value", "id"]).filter("key = 0")
    slices = [
        row[-1] for row in sorted(collect_rows(sliced.select("value", "id", "_slice")))
    ]
    assert slices == sorted(slices)
    assert max(map(slices.count, set(slices))) < len(slices) / 2


def test_running_total_equals_the_window(lopsided, as_if_large):
    window = Window.partitionBy("key").orderBy(desc("value"), "id")
    found = with_running_total(
        lopsided, ["key"], [-col("value"), "id"], col("value"), "total"
    )
    assert_same_rows(found, lopsided.withColumn("total", F.sum("value").over(window)))


def test_running_minimum_equals_the_window_across_slices_of_nulls(
    lopsided, as_if_large
):
    rare = when(col("value") > 45, F.hash("id", "value"))
    expected = lopsided.withColumn(
        "least", F.min(rare).over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        with_running_minimum(lopsided, ["key"], ["id"], rare, "least"), expected
    )


def test_a_whole_table_is_numbered_in_order(spark, lopsided):
    expected = lopsided.withColumn(
        "number", row_number().over(Window.orderBy("key", "id"))
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            with_global_row_number(lopsided, ["key", "id"], "number"), expected
        )


@pytest.mark.parametrize("chance_of_change", [0.01, 0.6])
def test_runs_are_joined_across_slices(spark, as_if_large, chance_of_change):
    rng, value, rows = random.Random(2), 0, []
    for position in range(900):
        value = rng.randrange(3) if rng.random() < chance_of_change else value
        rows.append((rng.choice("aaab"), position, position // 7, value))

    expected = []
    for group in "ab":
        own = (row for row in rows if row[0] == group)
        runs = [
            (value, [row[2] for row in run])
            for value, run in itertools.groupby(own, lambda row: row[3])
        ]
        for number, (value, days) in enumerate(runs, 1):
            following = runs[number][1][0] if number < len(runs) else None
            expected.append(
                (group, number, value, days[0], days[-1], len(days), following)
            )

    frame = spark.createDataFrame(
        rows, "group string, position int, day int, value int"
    )
    assert_same_rows(
        collapse_runs(frame, ["group"], ["position"], "value", "day"), expected
    )


def test_only_hot_keys_take_the_hot_plan_and_no_row_is_lost(spark, lopsided):
    def marked(route):
        return lambda rows: rows.withColumn("route", lit(route))

    with overridden(spark, {SMALL_TABLE_BYTES.name: 0, HOT_KEY_ROWS.name: 400}):
        routed = apply_by_key(lopsided, ["key"], marked("ordinary"), marked("hot"))
    assert_same_rows(routed, lopsided.selectExpr("*", "if(key = 0, 'hot', 'ordinary')"))


def assert_task_rows_bounded(spark, folder, job):
    """With eight times the made-up donors, each of whom is one row of the result, no task gets twice as many."""

    def most_donors_in_a_task(count):
        days = [datetime.date(2020, month, 1) for month in (1, 2, 3)]
        gifts = (
            gift(
                n,
                f"D{n // 3}, A",
                1000,
                transaction_dt=days[n % 3],
                transaction_pgi="P",
            )
            for n in range(3 * count)
        )
        tables = write_tables(folder / str(count), contributions_2020=gifts)
        result = job(spark, tables.path)
        assert_matches_sql(result, tables, job.__name__)
        return max(
            load
            for _, load in collect_rows(result.groupBy(spark_partition_id()).count())
        )

    with overridden(
        spark, {TASK_BYTES.name: 16_000, "spark.sql.shuffle.partitions": 2}
    ):
        assert most_donors_in_a_task(16_000) < 2 * most_donors_in_a_task(2000)


def test_more_donors_make_more_tasks_for_streaks_and_not_larger_ones(spark, tmp_path):
    assert_task_rows_bounded(spark, tmp_path, donors.recurring_gift_streaks)


def test_more_donors_make_more_tasks_for_balances_and_not_larger_ones(spark, tmp_path):
    assert_task_rows_bounded(spark, tmp_path, audits.over_limit_donors)


def test_a_split_window_equals_the_plain_one_and_spreads_the_hot_key(
    spark, lopsided, as_if_large
):
    hot = find_hot_keys(lopsided, ["key"])
    assert len(hot) == 2, "key 0 and the null key"
    totals = {"rows": F.count("*"), "rare": F.sum(when(col("value") > 48, col("id")))}
    found = SplitWindow("key", "id", hot).with_totals(lopsided, **totals)
    expected = lopsided.withColumns(
        {name: total.over(Window.partitionBy("key")) for name, total in totals.items()}
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        placed = collect_rows(
            found.drop("_piece").withColumn("task", spark_partition_id())
        )
    assert_same_rows([row[:-1] for row in placed], expected)
    tasks = [row[-1] for row in placed]
    assert max(map(tasks.count, set(tasks))) < 1.5 * len(tasks) / 8


def test_a_second_pass_through_a_split_window_shuffles_only_the_totals_of_hot_keys(
    lopsided, as_if_large
):
    def shuffles_of_rows(frame):
        return set(
            re.findall(
                r"Exchange hashpartitioning\(.*_piece.*", get_physical_plan(frame)
            )
        )

    window = SplitWindow("key", "id", find_hot_keys(lopsided, ["key"]))
    once = window.with_totals(lopsided, rows=F.count("*")).persist()
    once.count()
    before = shuffles_of_rows(once.select("*"))
    after = shuffles_of_rows(window.with_totals(once, total=F.sum("value")))
    once.unpersist()
    assert before and after == before


def test_the_summary_of_ordinary_donors_takes_one_pruned_scan_and_one_shuffle(
    spark, small
):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_physical_plan(report.cycle_summary(spark, small.path))
    assert (
        plan.count("contributions_2020.parquet")
        == plan.count("Exchange hashpartitioning")
        == 1
    )
    assert "StringContains(name" in plan and "image_num" not in plan


def test_the_summary_of_hot_donors_limits_their_gifts_before_shuffling(
    spark, awkward, as_if_large
):
    plan = get_physical_plan(report.cycle_summary(spark, awkward.path))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
