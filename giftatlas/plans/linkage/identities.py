"""Identity resolution across IDs and person keys, and grouping of contacts into households."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from giftatlas.defaults import CYCLES
from giftatlas.functions.cleaning import street
from giftatlas.functions.gifts import money_sum_or_zero
from giftatlas.functions.people import contact_key, name_from_key, zip5
from giftatlas.operators.collapse import campaign_totals
from giftatlas.operators.components import (
    cluster_by_shared_value,
    with_cluster_aggregates,
)
from giftatlas.operators.joins import skew_safe_join
from giftatlas.plans.inputs import read_donor_gifts, read_people
from giftatlas.sources.readers import DataLocation, read_table
from giftatlas.sources.workspace import materialize


def _build_match_key(key_type: str, *parts: Column) -> Column:
    """Build a composite match key. An array keeps the type and parts separate, so different keys cannot collide."""
    return array(lit(key_type), *parts)


def donor_identity_clusters(
    spark: SparkSession, data: DataLocation, *, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Assign each donor key to an identity cluster, with the cluster's key count and total amount.

    Keys belong to the same cluster if they share a voter ID, or have the same name and firm.
    """
    donor_firms = (
        read_donor_gifts(spark, data, cycles)
        .groupBy("person_key", "firm")
        .agg(F.sum("amount").alias("amount"))
    )
    donor_firms = materialize(donor_firms, "donor-jobs")
    name_firm_key = _build_match_key("job", name_from_key("person_key"), col("firm"))
    employees = donor_firms.filter("firm IS NOT NULL").select(
        "person_key", name_firm_key
    )
    voters = read_people(spark, data, "voters").select(
        "person_key", _build_match_key("voter", col("sboeid"))
    )
    return with_cluster_aggregates(
        donor_firms.groupBy("person_key").agg(F.sum("amount").alias("amount")),
        "person_key",
        cluster_by_shared_value(employees.union(voters).toDF("node", "value")),
        F.min("person_key").alias("cluster_key"),
        count("*").alias("cluster_size"),
        money_sum_or_zero("amount").alias("cluster_total"),
    ).drop("amount")


def contact_duplicate_clusters(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Assign each contact ID to a cluster of duplicates that share a person key, email or phone number.

    Households share phone numbers, so a phone match also requires the same first name.
    """
    contacts = read_table(spark, data, "contacts")
    person_key = contact_key()
    email = lower(trim("preferredemail"))
    phone = regexp_replace("preferredphone", "[^0-9]+", "")
    first_name = lower(trim("firstname"))
    match_keys = array(
        when(person_key.isNotNull(), _build_match_key("key", person_key)),
        when(email.contains("@"), _build_match_key("email", email)),
        when(
            (length(phone) == 10) & (first_name != ""),
            _build_match_key("phone", phone, first_name),
        ),
    )
    return with_cluster_aggregates(
        contacts.select("vanid").distinct(),
        "vanid",
        cluster_by_shared_value(
            contacts.select("vanid", explode(match_keys)).toDF("node", "value")
        ),
        F.min("vanid").alias("cluster_id"),
        count("*").alias("cluster_size"),
    )


def contact_households(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Group contacts by mailing address, with record counts, member counts and total campaign donations."""
    address_cols = ["zip5", "street"]
    contacts = (
        read_table(spark, data, "contacts")
        .withColumns(
            {
                "zip5": zip5("zip"),
                "street": street("address"),
                "person_key": contact_key(),
            }
        )
        .filter("zip5 != '' AND street != ''")
    )
    record_counts = contacts.groupBy(*address_cols).agg(
        count_distinct("vanid").alias("records")
    )
    donor_totals = campaign_totals(
        read_table(spark, data, "campaign_donations")
    ).withColumn("gives", lit(True))
    member_stats = (
        skew_safe_join(
            contacts.select(*address_cols, "person_key").distinct(),
            donor_totals,
            "person_key",
            "left",
        )
        .groupBy(*address_cols)
        .agg(
            count("person_key").alias("members"),
            count("gives").alias("giving_members"),
            money_sum_or_zero("total_to_candidate").alias("total_to_candidate"),
        )
    )
    return record_counts.join(member_stats, address_cols)
