"""Resolve employer spelling variants to a canonical name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, regexp_replace, struct

from giftatlas.defaults import CYCLES
from giftatlas.functions.cleaning import firm_stem
from giftatlas.functions.gifts import money_sum_or_zero
from giftatlas.functions.people import firm
from giftatlas.operators.components import connected_components, with_cluster_aggregates
from giftatlas.operators.edit_distance import edit_distance_join
from giftatlas.operators.joins import skew_safe_join
from giftatlas.plans.inputs import read_gifts
from giftatlas.sources.readers import DataLocation
from giftatlas.sources.workspace import materialize

# Typos must be rare: their row count is limited to a constant plus a fraction of the correct spelling's row count.
MAX_TYPO_ROWS = 2
MAX_TYPO_RATE = 0.05


def _aggregate_employer_spellings(gifts: DataFrame) -> DataFrame:
    """Return the row count, total amount, normalized name and stem for each raw ``employer`` that names a firm."""
    return (
        gifts.groupBy("employer")
        .agg(count("*").alias("row_count"), money_sum_or_zero("amount").alias("total"))
        .withColumn("firm", firm("employer"))
        .filter("firm IS NOT NULL")
        .withColumn("stem", firm_stem("firm"))
    )


def _aggregate_by_stem(spellings: DataFrame) -> DataFrame:
    """Aggregate by stem. The ``usual`` struct holds the most frequent normalized name and sorts most frequent first."""
    sum_exprs = [F.sum(name).alias(name) for name in ("rows", "money", "forms")]
    return (
        spellings.selectExpr(
            "stem", "firm", "row_count AS rows", "total AS money", "1 AS forms"
        )
        .groupBy("stem", "firm")
        .agg(*sum_exprs)
        .groupBy("stem")
        .agg(
            *sum_exprs,
            F.min(struct(-col("rows"), length("firm"), "firm")).alias("usual"),
        )
    )


def _find_misspellings(stems: DataFrame, min_letters: int) -> DataFrame:
    """Map each likely misspelled stem to the most frequent stem it could be a typo of.

    A typo is a single insertion, deletion or substitution, or a reordering of letters within edit distance 2.
    """
    # Block on digits so that LOCAL 12 is not treated as a typo of LOCAL 13.
    blocked_stems = stems.select(
        regexp_replace("stem", "[^0-9]+", "").alias("block"), col("stem").alias("text")
    )
    candidate_pairs = edit_distance_join(
        blocked_stems,
        blocked_stems.filter(length("text") >= min_letters),
        max_distance=2,
    )
    is_anagram = "sort_array(split(text, '')) = sort_array(split(match, ''))"
    typo_pairs = materialize(
        candidate_pairs.filter(f"distance = 1 OR distance = 2 AND {is_anagram}"),
        "slips",
    )

    typo_pairs = skew_safe_join(
        typo_pairs,
        stems.selectExpr("stem AS text", "struct(rows, stem) AS wrong"),
        "text",
    )
    typo_pairs = skew_safe_join(
        typo_pairs,
        stems.selectExpr("stem AS match", "struct(rows, stem) AS right"),
        "match",
    )
    rare_typos = typo_pairs.filter(
        f"wrong < right AND wrong.rows <= {MAX_TYPO_ROWS} + {MAX_TYPO_RATE} * right.rows"
    )
    return rare_typos.groupBy("text").agg(F.max("right")["stem"].alias("match"))


def employer_name_resolution(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycles: Sequence[int] = CYCLES,
    min_letters: int = 5,
) -> DataFrame:
    """Return each raw employer spelling with its ``resolved_name`` and the totals for the resolved employer.

    Spellings are merged if they differ only in case, whitespace, punctuation, accents or legal form, or if one is a
    rare typo of the other. The resolved name is the employer's most frequent normalized spelling. Non-employer values
    such as RETIRED are excluded.

    Typos are only matched to names of at least ``min_letters`` characters, because shorter names are often one edit
    away from a different firm.
    """
    spellings = materialize(
        _aggregate_employer_spellings(read_gifts(spark, data, cycles)), "spellings"
    )
    stems = materialize(_aggregate_by_stem(spellings), "stems")
    employers = with_cluster_aggregates(
        stems,
        "stem",
        connected_components(_find_misspellings(stems, min_letters)),
        F.min("usual")["firm"].alias("resolved_name"),
        F.sum("forms").alias("spellings"),
        F.sum("rows").alias("resolved_rows"),
        money_sum_or_zero("money").alias("resolved_total"),
    )
    return skew_safe_join(spellings, employers, "stem").select(
        "employer",
        "resolved_name",
        "row_count",
        "total",
        "spellings",
        "resolved_rows",
        "resolved_total",
    )
