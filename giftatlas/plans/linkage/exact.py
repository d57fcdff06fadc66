"""Linkage quality of the report's exact person key: match rates, key collisions and split identities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sort_array,
    when,
)

from giftatlas.defaults import CURRENT_CYCLE, CYCLES, PREVIOUS_CYCLE
from giftatlas.functions.gifts import money_sum_or_zero, share
from giftatlas.functions.people import is_zip5, name_from_key, zip_from_key
from giftatlas.plans.inputs import read_donor_gifts, read_people
from giftatlas.sources.readers import DataLocation, union_all


def link_match_rates(
    spark: SparkSession, data: DataLocation, *, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Count the donors per ZIP that match the voter file, the contact list and the campaign's donations."""
    sources = {
        "donor": read_donor_gifts(spark, data, cycles),
        "in_voters": read_people(spark, data, "voters"),
        "in_contacts": read_people(spark, data, "contacts"),
        "in_campaign": read_people(spark, data, "campaign_donations"),
    }
    flagged_keys = union_all(
        df.select("person_key", *(lit(flag == source).alias(flag) for flag in sources))
        for source, df in sources.items()
    )
    return (
        flagged_keys.groupBy("person_key")
        .agg(*(bool_or(flag).alias(flag) for flag in sources))
        .filter("donor")
        .groupBy(zip_from_key("person_key").alias("zip5"))
        .agg(
            count("*").alias("donors"),
            *(count_if(flag).alias(flag) for flag in sources if flag != "donor"),
            count_if(expr("NOT (in_voters OR in_contacts OR in_campaign)")).alias(
                "in_none"
            ),
        )
        .withColumn("voter_rate", share("in_voters", "donors"))
    )


def person_key_collisions(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE
) -> DataFrame:
    """Find donor keys shared by multiple voter IDs, whose report rows likely combine several people."""
    colliding_keys = (
        read_people(spark, data, "voters")
        .groupBy("person_key")
        .agg(sort_array(collect_set("sboeid")).alias("voter_ids"))
        .filter("size(voter_ids) > 1")
        .selectExpr("person_key", "bigint(size(voter_ids)) AS voter_count", "voter_ids")
    )
    donors = (
        read_donor_gifts(spark, data, [cycle])
        .groupBy("person_key")
        .agg(
            count_distinct("name").alias("name_spellings"),
            money_sum_or_zero("amount").alias("total"),
        )
    )
    return colliding_keys.join(donors, "person_key")


def moved_donors(
    spark: SparkSession,
    data: DataLocation,
    *,
    previous_cycle: int = PREVIOUS_CYCLE,
    cycle: int = CURRENT_CYCLE,
) -> DataFrame:
    """Find donors split across two report keys: same name and firm, with a single but different ZIP in each cycle."""
    # Keys with the same name differ only by ZIP. Cast it to int (-1 if malformed) to avoid a sort-based aggregation.
    zip_text = zip_from_key("person_key")
    gifts = (
        read_donor_gifts(spark, data, [previous_cycle, cycle])
        .filter("firm IS NOT NULL")
        .withColumn(
            "zip", when(is_zip5(zip_text), zip_text.try_cast("int")).otherwise(-1)
        )
    )
    agg_exprs = []
    for prefix, year in {"old": previous_cycle, "new": cycle}.items():
        zip_code, amount = (
            when(col("cycle") == year, col(name)) for name in ("zip", "amount")
        )
        unique_zip = when(F.min(zip_code) == F.max(zip_code), F.min(zip_code))
        agg_exprs += [
            unique_zip.alias(f"{prefix}_zip"),
            money_sum_or_zero(amount).alias(f"{prefix}_total"),
        ]
    return (
        gifts.groupBy(name_from_key("person_key").alias("name_key"), "firm")
        .agg(*agg_exprs)
        .filter("old_zip >= 0 AND new_zip >= 0 AND old_zip != new_zip")
        .selectExpr(
            "name_key",
            "firm",
            *(
                f"concat(lpad(string({prefix}_zip), 5, '0'), '+', name_key) AS {prefix}_key"
                for prefix in ("old", "new")
            ),
            "old_total",
            "new_total",
        )
    )
