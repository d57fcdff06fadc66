"""Donor behavior models. Each supervised model flags 20% of donors as ``held_out`` and excludes them from training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from giftatlas.defaults import CONDUIT_ID, CURRENT_CYCLE, CYCLES, PREVIOUS_CYCLE
from giftatlas.functions.dates import month_index
from giftatlas.functions.gifts import money_sum, share
from giftatlas.operators.gifts import apply_by_donor
from giftatlas.operators.learning import (
    unpivot_categories,
    is_held_out,
    fit_predict_regression,
    fit_predict_probability,
    fit_predict_cluster,
    with_target_encoding,
)
from giftatlas.plans.inputs import (
    read_donor_gifts,
    read_positive_gifts,
    read_supporters,
)
from giftatlas.sources.readers import DataLocation
from giftatlas.sources.workspace import materialize

MONTHS_PER_CYCLE = 24


def build_giving_features(cycle: int) -> dict[str, Column]:
    """Build aggregate features over a donor's positive gifts: frequency, amount, recency and channel."""
    log_amount = log("amount")
    month = month_index("gift_date") - (cycle - 1) * 12
    month = when(month.between(0, MONTHS_PER_CYCLE - 1), month)
    features = {
        "log_gifts": log(count("*")),
        "single_gift": count("*") == 1,
        "log_total": log(F.sum("amount")),
        "log_largest": F.max(log_amount),
        "log_smallest": F.min(log_amount),
        "log_typical": avg(log_amount),
        "first_month": F.min(month) / MONTHS_PER_CYCLE,
        "last_month": F.max(month) / MONTHS_PER_CYCLE,
        "log_months": log1p(bit_count(bit_or(F.pow(2, month).cast("int")))),
        "one_recipient": F.min(xxhash64("recipient_id"))
        == F.max(xxhash64("recipient_id")),
        "conduit_share": count_if(col("cmte_id") == CONDUIT_ID) / count("*"),
        "employed_share": count("firm") / count("*"),
        # Malformed keys rarely recur.
        "regular_key": col("person_key").rlike(r"\A[0-9]{5}\+[^+]+\+[^+]+\z"),
    }
    return {
        name: coalesce(expr.cast("double"), lit(0.0)).alias(name)
        for name, expr in features.items()
    }


def _build_returning_donor_features(
    spark: SparkSession, data: DataLocation, previous_cycle: int, cycle: int
) -> tuple[DataFrame, list[str]]:
    """Return previous-cycle donors with their features and largest gift per cycle, plus the feature column names."""
    previous_gifts, current_gifts = (
        read_donor_gifts(spark, data, [year]).filter("amount > 0")
        for year in (previous_cycle, cycle)
    )
    features = build_giving_features(previous_cycle)
    donors = previous_gifts.groupBy("person_key").agg(
        F.max("amount").alias(f"largest_{previous_cycle}"), *features.values()
    )
    labels = current_gifts.groupBy("person_key").agg(
        F.max("amount").alias(f"largest_{cycle}")
    )
    donors = donors.join(labels, "person_key", "left").withColumn(
        "held_out", is_held_out("person_key")
    )
    return materialize(donors, "donors"), list(features)


def repeat_donor_model(
    spark: SparkSession,
    data: DataLocation,
    *,
    previous_cycle: int = PREVIOUS_CYCLE,
    cycle: int = CURRENT_CYCLE,
) -> DataFrame:
    """Predict the probability that each donor gives again in ``cycle``, using only ``previous_cycle`` features."""
    donors, feature_cols = _build_returning_donor_features(
        spark, data, previous_cycle, cycle
    )
    gave_again = col(f"largest_{cycle}").isNotNull()
    probability = fit_predict_probability(donors, feature_cols, gave_again)
    return donors.select(
        "person_key",
        gave_again.alias("gave_again"),
        "held_out",
        probability.alias("probability"),
    )


def ask_amount_model(
    spark: SparkSession,
    data: DataLocation,
    *,
    previous_cycle: int = PREVIOUS_CYCLE,
    cycle: int = CURRENT_CYCLE,
) -> DataFrame:
    """Predict each donor's ask amount: their largest gift in the next cycle, assuming they give again.

    Amounts are modeled on a log scale. If there are no returning donors to train on, the prediction falls back to the
    donor's largest gift in the previous cycle.
    """
    donors, feature_cols = _build_returning_donor_features(
        spark, data, previous_cycle, cycle
    )
    log_prediction = fit_predict_regression(
        donors, feature_cols, log(f"largest_{cycle}")
    )
    predicted = exp(coalesce(log_prediction, "log_largest")).alias("predicted")
    return donors.select(
        "person_key",
        f"largest_{previous_cycle}",
        f"largest_{cycle}",
        "held_out",
        predicted,
    )


def campaign_propensity_model(
    spark: SparkSession, data: DataLocation, *, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Score each donor's propensity to support the campaign from their giving behavior, location and recipients."""
    gifts = read_donor_gifts(spark, data, cycles).filter("amount > 0")
    giving_features = build_giving_features(max(cycles))
    supporter = col("supporter")
    donors = materialize(
        gifts.groupBy("person_key")
        .agg(*giving_features.values())
        .join(read_supporters(spark, data, "amount > 0"), "person_key", "left")
        .withColumns(
            {"supporter": supporter.isNotNull(), "held_out": is_held_out("person_key")}
        ),
        "donors",
    )
    categorical_cols = ["recipient_id", "state", "zip5"]
    donor_categories = apply_by_donor(
        gifts, lambda df: unpivot_categories(df, "person_key", categorical_cols)
    )
    donors = materialize(
        with_target_encoding(donors, donor_categories, categorical_cols, supporter),
        "features",
    )
    score = fit_predict_probability(
        donors, [*giving_features, *categorical_cols], supporter
    )
    return donors.select("person_key", "supporter", "held_out", score.alias("score"))


def donor_segments(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    segments: int = 6,
) -> DataFrame:
    """Cluster donors into segments by gift count, average gift amount and number of distinct recipients."""
    donors = materialize(
        read_positive_gifts(spark, data, [cycle])
        .groupBy("person_key")
        .agg(
            count("*").alias("gifts"),
            money_sum("amount").alias("total"),
            count_distinct("recipient_id").alias("recipients"),
        ),
        "donors",
    )
    features = [log("gifts"), log(share("total", "gifts")), log("recipients")]
    return donors.withColumn("segment", fit_predict_cluster(donors, features, segments))
