"""Data quality audits for gifts made through the conduit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    upper,
    when,
)

from giftatlas.defaults import COMMITTEE_ID_PATTERN, CONDUIT_DELAY_DAYS, CYCLES
from giftatlas.operators.double_counts import find_double_counts
from giftatlas.operators.gifts import find_hot_donors, split_conduit
from giftatlas.operators.joins import skew_safe_join
from giftatlas.plans.inputs import read_committee_names, read_donor_gifts, read_gifts
from giftatlas.sources.readers import DataLocation


def conduit_double_counts(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    max_days: int = CONDUIT_DELAY_DAYS,
) -> DataFrame:
    """Find direct gifts already reported by the conduit, with the latest matching conduit row and the match count."""
    gifts = read_donor_gifts(spark, data, cycles)
    return find_double_counts(gifts, max_days, find_hot_donors(gifts))


def conduit_memo_audit(
    spark: SparkSession, data: DataLocation, *, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Find conduit gifts whose memo the report misparses or cannot parse, with the registered committees it mentions.

    The report extracts only the first match of the committee id pattern. This audit extracts all matches, ignoring case.
    """
    conduit_gifts, _ = split_conduit(read_gifts(spark, data, cycles))
    mentioned_ids = regexp_extract_all(
        "memo_text", lit(f"(?i){COMMITTEE_ID_PATTERN}"), 0
    )
    gift_cols = ["cycle", "sub_id", "amount", "extracted_id"]
    mentions = (
        conduit_gifts.withColumnRenamed("recipient_id", "extracted_id")
        .select(*gift_cols, explode_outer(mentioned_ids).alias("mention"))
        .withColumn("mention", upper("mention"))
    )
    committees = read_committee_names(spark, data, cycles)
    committees = committees.selectExpr(
        "cycle", "recipient_id AS mention", "recipient_id AS known"
    )

    known_ids = col("known_ids")
    verdict = (
        when(size(known_ids) == 0, "no_recipient")
        .when(size(known_ids) > 1, "ambiguous")
        .when(~get(known_ids, 0).eqNullSafe(col("extracted_id")), "recoverable")
    )
    return (
        skew_safe_join(mentions, committees, ["cycle", "mention"], "left")
        .groupBy(*gift_cols)
        .agg(sort_array(collect_set("known")).alias("known_ids"))
        .withColumn("verdict", verdict)
        .filter("verdict IS NOT NULL")
    )
