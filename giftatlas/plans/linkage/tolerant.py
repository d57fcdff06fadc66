"""Cleaned-name and fuzzy matching to recover links that the exact key misses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit, min_by, struct

from giftatlas.defaults import CURRENT_CYCLE
from giftatlas.functions.cleaning import cleaned_contribution_key, cleaned_voter_key
from giftatlas.functions.people import voter_key
from giftatlas.operators.edit_distance import edit_distance_join
from giftatlas.operators.joins import many_to_many_join, skew_safe_join
from giftatlas.operators.skew import materialize_if_large
from giftatlas.plans.inputs import read_donor_gifts, read_gifts, read_people
from giftatlas.sources.readers import DataLocation, read_table, union_all
from giftatlas.sources.workspace import materialize

# Donor-to-voter match methods in priority order, most reliable first.
MATCH_METHODS = ("exact", "cleaned", "fuzzy")


def _filter_linkable_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose ``link_key`` has a first and last name. Materialize first so each name is cleaned only once."""
    return materialize(df, "link-keys").filter(
        "NOT contains(link_key, '++') AND NOT endswith(link_key, '+')"
    )


def cleaned_name_links(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE
) -> DataFrame:
    """Match each reported name and ZIP to voters on the cleaned key, and include the number of candidates.

    Cleaning handles two-word surnames, accents, punctuation and ZIP codes with missing leading zeros.
    """
    spellings = read_gifts(spark, data, [cycle]).select("name", "zip_code").distinct()
    spellings = _filter_linkable_rows(
        spellings.withColumn("link_key", cleaned_contribution_key())
    )

    voters = read_table(spark, data, "voters")
    voters = _filter_linkable_rows(
        voters.select(cleaned_voter_key().alias("link_key"), "sboeid").distinct()
    )
    voters = skew_safe_join(
        voters,
        voters.groupBy("link_key").agg(count("*").alias("candidates")),
        "link_key",
    )

    links = many_to_many_join(
        spellings, materialize_if_large(voters, "candidates"), ["link_key"]
    )
    return links.select("name", "zip_code", "sboeid", "link_key", "candidates")


def _find_closest_voters(
    donors: DataFrame, voters: DataFrame, max_distance: int
) -> DataFrame:
    """For each donor ``person_key`` with no exact match, find the closest voter key in its ZIP by edit distance."""
    keys = materialize(
        donors.selectExpr("person_key", "false AS is_voter")
        .union(voters.selectExpr("person_key", "true AS is_voter"))
        .groupBy("person_key")
        .agg(bool_or("is_voter").alias("is_voter"))
        .selectExpr(
            "left(person_key, 5) AS block", "substr(person_key, 6) AS text", "is_voter"
        ),
        "keys",
    )
    voters = keys.filter("is_voter")
    unmatched = skew_safe_join(
        keys.filter("NOT is_voter"),
        voters.select("block").distinct(),
        "block",
        "left_semi",
    )
    return (
        edit_distance_join(
            materialize_if_large(unmatched, "unmatched"), voters, max_distance
        )
        .groupBy("text", "block")
        .agg(
            F.min(struct("distance", "match")).alias("best"),
            count("*").alias("candidates"),
        )
        .selectExpr(
            "block || text AS person_key",
            "block || best.match AS voter_key",
            "best.distance",
            "candidates",
        )
    )


def fuzzy_voter_links(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match donors with no exact match to the closest voter in the same ZIP, and count the candidates."""
    return _find_closest_voters(
        read_donor_gifts(spark, data, [cycle]),
        read_people(spark, data, "voters"),
        max_distance,
    )


def _min_max_voter_ids(min_col: str, max_col: str) -> list[Column]:
    """Return min and max voter ID aggregates, which are equal if and only if the group has a single voter."""
    return [F.min(min_col).alias("least_id"), F.max(max_col).alias("greatest_id")]


def best_voter_links(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    max_distance: int = 2
) -> DataFrame:
    """Link each donor to one voter ID using the first ``method`` that finds a match: exact, cleaned, then fuzzy.

    The method and ID are null if nothing matches. The ID is also null if the method matches multiple voters or
    multiple spellings.
    """
    spellings = (
        read_donor_gifts(spark, data, [cycle])
        .select("person_key", "name", "zip_code")
        .distinct()
    )
    spellings = materialize(spellings, "spellings")
    donors = materialize(spellings.select("person_key").distinct(), "donors")
    key_cols = voter_key().alias("voter_key"), cleaned_voter_key().alias("link_key")
    voters = materialize(
        read_table(spark, data, "voters").select(*key_cols, "sboeid"), "voter-keys"
    )
    id_aggs = _min_max_voter_ids("sboeid", "sboeid")
    ids_by_voter_key = materialize(
        voters.filter("voter_key IS NOT NULL").groupBy("voter_key").agg(*id_aggs),
        "voter-ids",
    )
    ids_by_link_key = _filter_linkable_rows(voters.groupBy("link_key").agg(*id_aggs))
    link_keys = _filter_linkable_rows(
        spellings.select(
            "person_key", cleaned_contribution_key().alias("link_key")
        ).distinct()
    )

    ids_by_person_key = ids_by_voter_key.withColumnRenamed("voter_key", "person_key")
    matches_by_method = {
        "exact": ids_by_person_key.withColumn("candidates", lit(1)),
        "cleaned": skew_safe_join(link_keys, ids_by_link_key, "link_key").withColumn(
            "candidates", lit(1)
        ),
        "fuzzy": _find_closest_voters(donors, ids_by_person_key, max_distance).join(
            ids_by_voter_key, "voter_key"
        ),
    }
    all_matches = union_all(
        matches_by_method[method].select(
            "person_key",
            lit(priority).alias("trust"),
            "least_id",
            "greatest_id",
            "candidates",
        )
        for priority, method in enumerate(MATCH_METHODS)
    )
    best_matches = (
        all_matches.groupBy("person_key", "trust", "candidates")
        .agg(*_min_max_voter_ids("least_id", "greatest_id"))
        .withColumn(
            "sboeid",
            expr("if(least_id = greatest_id AND candidates = 1, least_id, NULL)"),
        )
        .groupBy("person_key")
        .agg(
            lit(list(MATCH_METHODS))[F.min("trust")].alias("method"),
            min_by("sboeid", "trust").alias("sboeid"),
        )
    )
    return donors.join(best_matches, "person_key", "left")
