"""Record linkage classifier that predicts whether a contribution came from a given voter."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    greatest,
    length,
    levenshtein,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
)

from giftatlas.defaults import CURRENT_CYCLE
from giftatlas.functions.cleaning import (
    clean_given_name,
    clean_surname,
    clean_zip,
    plain_letters,
)
from giftatlas.functions.people import first_word
from giftatlas.operators.joins import salted_join, skew_safe_join
from giftatlas.operators.learning import is_held_out, fit_predict_probability
from giftatlas.sources.readers import DataLocation, read_table
from giftatlas.sources.workspace import materialize

PAIR_KEY = ["sub_id", "sboeid"]

# For each agreement feature, the fields that must all match between the contribution and a single voter record.
AGREEMENT_FIELDS = {
    "same_given": ["given"],
    "same_surname": ["surname"],
    "same_name": ["given", "surname"],
    "same_zip": ["zip"],
    "same_town": ["town"],
    "same_all": ["given", "surname", "zip"],
}

# Minimum Levenshtein similarity (1 - distance / longer length) for two names to count as close.
SIMILARITY_THRESHOLD = 0.6


def _clean_contributions(contributions: DataFrame) -> DataFrame:
    """Normalize the match fields of each contribution. Names without a comma are parsed as ``FIRST LAST``."""
    has_comma = col("name").contains(",")
    last_word = substring_index(trim("name"), " ", -1)
    return contributions.select(
        "sub_id",
        when(has_comma, clean_given_name("name"))
        .otherwise(plain_letters(first_word("name")))
        .alias("given"),
        when(has_comma, clean_surname("name"))
        .otherwise(plain_letters(last_word))
        .alias("surname"),
        clean_zip("zip_code").alias("zip"),
        plain_letters("city").alias("town"),
    )


def _clean_voter_records(voters: DataFrame) -> DataFrame:
    """Normalize the match fields of voter records and deduplicate the result."""
    return voters.select(
        "sboeid",
        "regdate",
        plain_letters(first_word("firstname")).alias("given"),
        plain_letters("lastname").alias("surname"),
        plain_letters("prevname").alias("former"),
        clean_zip("rzip5").alias("zip"),
        plain_letters("towncity").alias("town"),
    ).distinct()


def _explode_match_keys(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Unpivot to one row per ``agreement`` type whose fields are all non-empty, concatenating them into ``value``."""
    match_keys = {}
    for name, fields in AGREEMENT_FIELDS.items():
        all_non_empty = expr(" AND ".join(f"{field} != ''" for field in fields))
        match_keys[name] = when(all_non_empty, concat_ws("+", *fields))
    return (
        df.withColumns(match_keys)
        .unpivot(id_cols, list(match_keys), "agreement", "value")
        .filter("value IS NOT NULL")
    )


def _compute_field_agreements(pairs: DataFrame, registrations: DataFrame) -> DataFrame:
    """Flag each pair's agreements with any of the voter's records, using one equi-join regardless of record count."""
    voter_match_keys = _explode_match_keys(registrations, ["sboeid"]).distinct()
    agreements = skew_safe_join(
        _explode_match_keys(pairs, PAIR_KEY),
        voter_match_keys,
        voter_match_keys.columns,
        "left_semi",
    )
    return agreements.groupBy(*PAIR_KEY).agg(
        *(count_if(col("agreement") == name).alias(name) for name in AGREEMENT_FIELDS)
    )


def _build_name_similarity_features() -> dict[str, Column]:
    """Build name similarity features against the voter's ``latest`` record, allowing swapped first and last names."""

    def levenshtein_similarity(field: str, voter_field: str) -> Column:
        name_cols = (col(field), col("latest")[voter_field])
        return 1 - try_divide(
            levenshtein(*name_cols), greatest(*map(length, name_cols))
        )

    given_similarity = greatest(
        levenshtein_similarity("given", "given"),
        levenshtein_similarity("surname", "given"),
    )
    surname_similarity = greatest(
        levenshtein_similarity("surname", "surname"),
        levenshtein_similarity("surname", "former"),
        levenshtein_similarity("given", "surname"),
    )
    is_given_prefix = expr("given != '' AND startswith(latest.given, given)")
    is_close_name = ((given_similarity >= SIMILARITY_THRESHOLD) | is_given_prefix) & (
        surname_similarity >= SIMILARITY_THRESHOLD
    )
    return {
        "given_likeness": given_similarity,
        "surname_likeness": surname_similarity,
        "shortened_given": is_given_prefix.cast("int"),
        "close_name": is_close_name.cast("int"),
        "close_name_and_zip": is_close_name.cast("int") * col("same_zip"),
    }


def _build_pair_features(
    pairs: DataFrame, contributions: DataFrame, voters: DataFrame
) -> DataFrame:
    """Build features for pairs whose contribution and voter both exist. Only rows referenced by a pair are cleaned."""
    referenced_rows = skew_safe_join(
        contributions, pairs.select("sub_id").distinct(), "sub_id", "left_semi"
    )
    pairs = materialize(
        salted_join(
            pairs, _clean_contributions(referenced_rows.distinct()), ["sub_id"]
        ),
        "pairs",
    )

    referenced_rows = skew_safe_join(
        voters, pairs.select("sboeid").distinct(), "sboeid", "left_semi"
    )
    registrations = materialize(_clean_voter_records(referenced_rows), "registrations")
    latest_record = F.max(struct("regdate", "given", "surname", "former")).alias(
        "latest"
    )

    similarity_features = _build_name_similarity_features()
    return (
        skew_safe_join(
            pairs, registrations.groupBy("sboeid").agg(latest_record), "sboeid"
        )
        .join(_compute_field_agreements(pairs, registrations), PAIR_KEY, "left")
        .withColumns(similarity_features)
        .select(*PAIR_KEY, *AGREEMENT_FIELDS, *similarity_features)
    )


def voter_match_model(
    spark: SparkSession, data: DataLocation, *, cycle: int = CURRENT_CYCLE
) -> DataFrame:
    """Train on staff labels and score each review with the probability that its two records are the same person.

    This also classifies the pairs that staff left unlabeled. All reviews of a pair fall on the same side of the
    train/holdout split.
    """
    reviews = read_table(spark, data, "match_reviews")
    contributions = read_table(spark, data, f"contributions_{cycle}").select(
        "sub_id", "name", "zip_code", "city"
    )
    pair_features = _build_pair_features(
        reviews.select(*PAIR_KEY).distinct(),
        contributions,
        read_table(spark, data, "voters"),
    )
    feature_cols = pair_features.drop(*PAIR_KEY).columns

    dataset = salted_join(reviews, pair_features, PAIR_KEY, "left").fillna(
        0, feature_cols
    )
    dataset = materialize(
        dataset.withColumn("held_out", is_held_out(*PAIR_KEY)), "reviews"
    )
    probability = fit_predict_probability(
        dataset, feature_cols, col("same_person")
    ).alias("probability")
    return dataset.select(*reviews.columns, "held_out", probability).withColumn(
        "is_match", col("probability") >= 0.5
    )
