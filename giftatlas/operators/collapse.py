"""Aggregate sources with duplicate person records to one row per person, and join them for enrichment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    expr,
    lower,
    size,
    sort_array,
    when,
)

from giftatlas.functions.gifts import money_sum
from giftatlas.functions.people import (
    campaign_key,
    contact_key,
    zip_from_key,
    voter_key,
)
from giftatlas.operators.joins import skew_safe_join
from giftatlas.sources.schemas import SCHEMAS

# Report columns: everything except the names, with the voter id and history last.
_VOTER_IDENTITY_COLUMNS = ("sboeid", "lastname", "firstname", "rzip5", "voterhistory")
VOTER_COLUMNS = (
    *(name for name in SCHEMAS["voters"].names if name not in _VOTER_IDENTITY_COLUMNS),
    "sboeid",
)
CONTACT_COLUMNS = tuple(
    name for name in SCHEMAS["contacts"].names if name not in ("firstname", "lastname")
)


def aggregate_by_key(
    df: DataFrame,
    key: Column,
    greatest: Sequence[str] = (),
    summed: Sequence[str] = (),
    listed: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per key with each column's maximum, sum or distinct values. Null keys form one group.

    Columns are aggregated independently, so an output row can mix values from several records. All three use partial
    aggregation before the shuffle, so the cost of a hot key is bounded by the size of its result.
    """

    def concat_distinct(name: str) -> Column:
        values = sort_array(collect_set(name))
        return when(size(values) > 0, array_join(values, ","))

    return df.groupBy(key).agg(
        *(expr(f"max(`{name}`) AS `{name}`") for name in greatest),
        *(money_sum(name).alias(name) for name in summed),
        *(concat_distinct(name).alias(name) for name in listed),
    )


def collapse_voters(voters: DataFrame) -> DataFrame:
    """Aggregate to one row per ``voter_key``, combining the voting histories of all its records."""
    return aggregate_by_key(
        voters,
        voter_key().alias("voter_key"),
        greatest=VOTER_COLUMNS,
        listed=["voterhistory"],
    )


def collapse_contacts(contacts: DataFrame) -> DataFrame:
    """Aggregate to one row per ``contact_key``."""
    return aggregate_by_key(
        contacts, contact_key().alias("contact_key"), greatest=CONTACT_COLUMNS
    )


def campaign_totals(donations: DataFrame) -> DataFrame:
    """Sum donations per ``person_key`` as ``total_to_candidate``."""
    totals = aggregate_by_key(
        donations, campaign_key().alias("person_key"), summed=["amount"]
    )
    return totals.withColumnRenamed("amount", "total_to_candidate")


def filter_keys_by_zip(df: DataFrame, key: Column, zips: DataFrame) -> DataFrame:
    """Keep rows whose key can match a donor in ``zips``, to avoid aggregating a whole state for one district."""
    prefixes = zips.select(zip_from_key(lower("zip_code")).alias("_zip"))
    return skew_safe_join(
        df.withColumn("_zip", zip_from_key(key)), prefixes, "_zip", "left_semi"
    ).drop("_zip")


def enrich(people: DataFrame, *sources: DataFrame) -> DataFrame:
    """Left join each aggregated source, matching its first column to ``person_key``. Unmatched columns are null.

    Join keys are unique on every side, so the joins preserve the row count, cannot skew, and share one partitioning.
    """
    for source in sources:
        join_key = source.columns[0]
        people = people.join(
            source,
            (
                join_key
                if join_key == "person_key"
                else col("person_key") == col(join_key)
            ),
            "left",
        )
    return people
