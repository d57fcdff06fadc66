"""Gift aggregations per donor and cycle."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    repeat,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from giftatlas.defaults import CURRENT_CYCLE, TOP_GIFTS_COUNT
from giftatlas.functions.gifts import employment_label, gift_label, money_sum
from giftatlas.operators.gifts import find_hot_donors, itemise
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.ordered import SortOrder, top_k, with_running_total
from giftatlas.operators.skew import is_hot_key
from giftatlas.sources.workspace import materialize

DONOR_CYCLE_KEYS = ("cycle", "person_key")
MEASURES = ("total", "largest", "number_of_donations", "list", "employment")


def giving_aggregates() -> list[Column]:
    """Return the ``total``, ``largest`` and ``number_of_donations`` aggregates over non-null amounts.

    A group with no non-null amounts yields null, null and 0.
    """
    return [
        money_sum("amount").alias("total"),
        F.max("amount").alias("largest"),
        count("amount").alias("number_of_donations"),
    ]


def merge_giving_aggregates() -> list[Column]:
    """Return the aggregates that merge partial results of ``giving_aggregates``."""
    return [
        money_sum("total").alias("total"),
        F.max("largest").alias("largest"),
        F.sum("number_of_donations").alias("number_of_donations"),
    ]


def giving_stats(
    gifts: DataFrame, group_cols: Sequence[str] = DONOR_CYCLE_KEYS
) -> DataFrame:
    """Compute the total, largest gift and gift count per group. Refunds reduce the total and are included in the count."""
    return gifts.groupBy(*group_cols).agg(*giving_aggregates())


def _largest_first_sort_keys(name_col: str = "cmte_nm") -> list[Column]:
    """Return ascending sort keys that order by amount descending, then committee name, with nulls last in both."""
    return [isnull("amount"), -col("amount"), isnull(name_col), col(name_col)]


def top_k_gifts(gifts: DataFrame, k: int = TOP_GIFTS_COUNT) -> DataFrame:
    """Return each donor's ``k`` largest gifts per cycle, ranked in ``top_k``. Break ties by committee name, then row id."""
    # Spark sorts fastest when the leading key has high cardinality.
    return top_k(
        gifts,
        ["person_key", "cycle"],
        [*_largest_first_sort_keys(), "sub_id"],
        k,
        "top_k",
    )


def rank_gifts(gifts: DataFrame) -> DataFrame:
    """Rank all gifts using the same ordering as ``top_k_gifts``."""
    # A materialized unique id breaks ties between exact duplicates, so even a large run of them can be range-partitioned.
    gifts_with_id = materialize(
        gifts.withColumn("_serial", monotonically_increasing_id()), "gifts"
    )
    order = [*_largest_first_sort_keys(), "sub_id", "_serial"]
    ranked = with_running_total(
        gifts_with_id, ["person_key", "cycle"], order, lit(1), "top_k"
    )
    return ranked.select(*gifts.columns, col("top_k").cast("int"))


def _preaggregate_hot_donors(
    hot_gifts: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    k: int,
    detail: Sequence[str],
) -> DataFrame:
    """Reduce hot donors' gifts to each group's top ``k`` by ``order``, plus a partial aggregate per ``detail`` value."""
    distinct_gifts = materialize(
        hot_gifts.groupBy(*hot_gifts.columns).agg(
            count("*").alias("_copies"), *giving_aggregates()
        ),
        "hot-gifts",
    )
    capped_copies = distinct_gifts.withColumn(
        "_copy", explode(sequence(lit(1), least("_copies", lit(k))))
    )
    candidates = top_k(capped_copies, group_cols, order, k).select(
        *hot_gifts.columns, lit(True).alias("_listed")
    )
    partial_aggs = distinct_gifts.groupBy(*group_cols, *detail).agg(
        F.sum("_copies").alias("_copies"), *merge_giving_aggregates()
    )
    return candidates.unionByName(partial_aggs, allowMissingColumns=True)


def _build_summary_entries(
    gifts: DataFrame,
    hot_donors: Collection[int],
    group_cols: Sequence[str],
    order: SortOrder,
    k: int,
    detail: Sequence[str],
) -> DataFrame:
    """Build a bounded number of input rows for each group's summary, partitioned by donor.

    Each gift of a non-hot donor becomes a single-row partial aggregate with ``_copies`` and the three measures. Hot
    donors' gifts are first pre-aggregated across many tasks. Each group's top ``k`` gifts by ``order`` are flagged as
    ``_listed``. They are selected by a sort, which can spill to disk, so no aggregate collects more than ``k`` gifts.
    """
    entries = gifts.selectExpr(
        "*",
        "true AS _listed",
        "1 AS _copies",
        "amount AS total",
        "amount AS largest",
        "int(amount IS NOT NULL) AS number_of_donations",
    )
    if hot_donors:
        is_hot = is_hot_key(["person_key"], hot_donors)
        entries = entries.filter(~is_hot).unionByName(
            _preaggregate_hot_donors(gifts.filter(is_hot), group_cols, order, k, detail)
        )
    # Spark sorts fastest when the leading key has high cardinality.
    group_window = Window.partitionBy(
        "person_key", *(name for name in group_cols if name != "person_key")
    )
    row_num = row_number().over(group_window.orderBy(desc("_listed"), *order))
    return entries.repartition("person_key").withColumn(
        "_listed", col("_listed") & (row_num <= k)
    )


def giving_with_top_amounts(
    gifts: DataFrame,
    group_cols: Sequence[str],
    k: int,
    hot_donors: Collection[int] | None = None,
) -> DataFrame:
    """Compute ``giving_stats`` for groups within a donor, plus ``top_amounts``: the ``k`` largest amounts, descending."""
    hot_donors = find_hot_donors(gifts) if hot_donors is None else hot_donors
    entries = _build_summary_entries(
        gifts.select(*group_cols, "amount"),
        hot_donors,
        group_cols,
        [desc("amount")],
        k,
        detail=[],
    )
    top_amounts = sort_array(
        collect_list(when(col("_listed"), col("amount"))), asc=False
    )
    return entries.groupBy(*group_cols).agg(
        *merge_giving_aggregates(), top_amounts.alias("top_amounts")
    )


def _join_with_commas(labels: Column) -> Column:
    return nullif(array_join(labels, ","), lit(""))


def _collect_employment_labels(once: Column) -> Column:
    """Collect a group's employment labels in ascending order, deduplicated if ``once`` is true, else one per gift."""
    distinct_labels = sort_array(collect_set(when(once, col("job"))))
    label_counts = sort_array(
        collect_list(when(~once & isnotnull("_copies"), struct("job", "_copies")))
    )

    def repeat_label(entry: Column) -> Column:
        return concat(
            entry["job"], repeat(concat(lit(","), entry["job"]), entry["_copies"] - 1)
        )

    return concat(distinct_labels, transform(label_counts, repeat_label))


def cycle_summary(
    gifts: DataFrame,
    committees: DataFrame,
    k: int = TOP_GIFTS_COUNT,
    distinct_employment: Collection[int] = (CURRENT_CYCLE,),
) -> DataFrame:
    """Aggregate gifts to registered committees into one row per cycle and donor, with the five ``MEASURES``.

    ``list`` holds the labels of the ``k`` largest gifts; a gift with a null amount or committee name counts toward
    ``k`` but has no label. ``employment`` lists every gift's occupation and employer in ascending order, deduplicated
    for the cycles in ``distinct_employment``. Empty lists are returned as null.
    """
    gifts = gifts.filter("person_key IS NOT NULL")
    labelled = itemise(gifts, committees).select(
        *DONOR_CYCLE_KEYS,
        "amount",
        gift_label(col("amount"), "cmte_nm").alias("label"),
        employment_label("occupation", "employer").alias("job"),
    )
    # For equal amounts, sorting by label is equivalent to sorting by committee name.
    order = _largest_first_sort_keys("label")
    top_gifts = sort_array(collect_list(when(col("_listed"), struct(*order))))
    return (
        _build_summary_entries(
            labelled, find_hot_donors(gifts), DONOR_CYCLE_KEYS, order, k, detail=["job"]
        )
        .groupBy("person_key", "cycle")
        .agg(
            *merge_giving_aggregates(),
            _join_with_commas(top_gifts["label"]).alias("list"),
            _join_with_commas(
                _collect_employment_labels(once=col("cycle").isin(*distinct_employment))
            ).alias("employment"),
        )
        .select(*DONOR_CYCLE_KEYS, *MEASURES)
    )


def top_gift_lists(gifts: DataFrame, k: int = TOP_GIFTS_COUNT) -> DataFrame:
    """Compute only the ``list`` column of ``cycle_summary`` from itemised gifts, collecting at most ``k`` per group."""
    labels = sort_array(
        collect_list(
            struct("top_k", gift_label(col("amount"), "cmte_nm").alias("label"))
        )
    )
    return (
        top_k_gifts(gifts, k)
        .groupBy(*DONOR_CYCLE_KEYS)
        .agg(_join_with_commas(labels["label"]).alias("list"))
    )


def with_top_gifts(gifts: DataFrame, k: int = TOP_GIFTS_COUNT) -> DataFrame:
    """Join each itemised gift to the ``list`` of its donor's largest gifts in that cycle. The input is read once."""
    gifts = materialize(gifts, "gifts")
    return skew_safe_join(gifts, top_gift_lists(gifts, k), DONOR_CYCLE_KEYS)


def pivot_cycles(
    summary: DataFrame, cycles: Sequence[int], anchor_cycle: int | None
) -> DataFrame:
    """Pivot to one row per donor with ``<measure>_<cycle>`` columns, which are null for cycles without gifts.

    If ``anchor_cycle`` is set, keep only donors who gave in that cycle. Otherwise, keep all donors.
    """
    cycle_structs = [
        first(when(col("cycle") == cycle, struct(*MEASURES)), ignorenulls=True).alias(
            f"in_{cycle}"
        )
        for cycle in cycles
    ]
    donors = summary.groupBy("person_key").agg(*cycle_structs)
    if anchor_cycle is not None:
        donors = donors.filter(f"in_{anchor_cycle} IS NOT NULL")
    return donors.selectExpr(
        "person_key",
        *(
            f"in_{cycle}.{measure} AS {measure}_{cycle}"
            for measure in MEASURES
            for cycle in cycles
        ),
    )
