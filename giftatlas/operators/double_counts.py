"""Detect gifts reported by both the conduit and the recipient."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_date, when

from giftatlas.defaults import CONDUIT_ID
from giftatlas.operators.gifts import deduplicate_gifts, filter_supporting_gifts
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.skew import apply_by_key
from giftatlas.sources.workspace import materialize

GIFT_MATCH_KEYS = ["person_key", "recipient_id", "amount", "cycle"]


def _select_distinct_reports(gifts: DataFrame) -> DataFrame:
    via_conduit = col("cmte_id") == CONDUIT_ID
    return deduplicate_gifts(
        filter_supporting_gifts(gifts).filter("gift_date IS NOT NULL"),
        "person_key",
        "recipient_id",
        "amount",
        unix_date("gift_date").alias("day"),
        via_conduit.cast("int").alias("reports"),
        when(via_conduit, col("sub_id")).alias("report_id"),
    )


def _match_prior_conduit_reports(df: DataFrame, max_days: int) -> DataFrame:
    """Keep rows with a matching conduit report in the last ``max_days``, adding the latest match and the match count.

    Each input row represents ``reports`` conduit rows (possibly zero) on its ``day``; ``report_id`` is their lowest id.
    Both window frames are cumulative, so the cost does not depend on how many rows fall within the lookback period.
    """
    window = Window.partitionBy(*GIFT_MATCH_KEYS).orderBy("day")
    through_current_day, before_lookback = (
        window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -max_days - 1)
    )
    latest = F.min(
        when(col("reports") > 0, struct(-col("day"), "report_id", "day"))
    ).over(through_current_day)
    candidate_count = F.sum("reports").over(through_current_day) - coalesce(
        F.sum("reports").over(before_lookback), lit(0)
    )
    return df.withColumns({"latest": latest, "candidates": candidate_count}).filter(
        "candidates > 0"
    )


def find_double_counts(
    gifts: DataFrame, max_days: int, hot_donors: Collection[int] | None = None
) -> DataFrame:
    """Find direct gifts the conduit reported up to ``max_days`` earlier with the same donor, recipient and amount.

    Uses window functions to avoid a pairwise join of direct and conduit rows. A hot donor's gifts are matched once per
    day rather than once per row.
    """

    def match_per_row(non_hot_gifts: DataFrame) -> DataFrame:
        return _match_prior_conduit_reports(
            _select_distinct_reports(non_hot_gifts), max_days
        ).filter("reports = 0")

    def match_per_day(hot_gifts: DataFrame) -> DataFrame:
        reports = materialize(_select_distinct_reports(hot_gifts), "hot-gifts")
        daily_keys = [*GIFT_MATCH_KEYS, "day"]
        daily_reports = reports.groupBy(*daily_keys).agg(
            F.sum("reports").alias("reports"), F.min("report_id").alias("report_id")
        )
        matches = materialize(
            _match_prior_conduit_reports(daily_reports, max_days).drop(
                "reports", "report_id"
            ),
            "findings",
        )
        return skew_safe_join(reports.filter("reports = 0"), matches, daily_keys)

    return apply_by_key(
        gifts, ["person_key"], match_per_row, match_per_day, hot_donors
    ).selectExpr(
        "cycle",
        "sub_id AS direct_sub_id",
        "latest.report_id AS conduit_sub_id",
        "person_key",
        "recipient_id",
        "amount",
        "day - latest.day AS days_apart",
        "candidates",
    )
