"""Transform raw contribution records into gifts with a donor key and a resolved recipient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit

from giftatlas.defaults import COMMITTEE_ID_PATTERN, CONDUIT_ID
from giftatlas.functions.gifts import recipient_id
from giftatlas.functions.people import (
    contribution_key,
    firm,
    has_contribution_key,
    zip5,
)
from giftatlas.operators.joins import skew_safe_join
from giftatlas.operators.skew import Transform, apply_by_key, find_hot_keys

GIFT_COLUMNS = (
    "cycle",
    "sub_id",
    "person_key",
    "name",
    "amount",
    "recipient_id",
    "occupation",
    "employer",
)


def split_conduit(
    contributions: DataFrame, conduit_id: str = CONDUIT_ID
) -> tuple[DataFrame, DataFrame]:
    """Split into rows filed by the conduit and rows filed by other committees. Rows with a null filer are dropped."""
    filer = col("cmte_id")
    return contributions.filter(filer == conduit_id), contributions.filter(
        filer != conduit_id
    )


def reattribute(
    contributions: DataFrame,
    conduit_id: str = CONDUIT_ID,
    pattern: str = COMMITTEE_ID_PATTERN,
) -> DataFrame:
    """Replace the conduit's id with the committee id in the memo (null if absent). Rows with no filer are dropped."""
    return contributions.filter(col("cmte_id").isNotNull()).withColumn(
        "cmte_id", recipient_id(conduit_id, pattern)
    )


def _with_gift_columns(
    contributions: DataFrame, key: Column, conduit_id: str
) -> DataFrame:
    return contributions.withColumns(
        {
            "person_key": key,
            "recipient_id": recipient_id(conduit_id),
            "zip5": zip5("zip_code"),
            "firm": firm("employer"),
            "amount": col("transaction_amt"),
            "gift_date": col("transaction_dt"),
        }
    )


def to_gifts(contributions: DataFrame, conduit_id: str = CONDUIT_ID) -> DataFrame:
    """Add ``person_key``, ``recipient_id``, ``zip5``, ``firm``, ``amount`` and ``gift_date`` to every row.

    Column pruning ensures that Spark only reads and computes the columns a job uses.
    """
    return _with_gift_columns(contributions, contribution_key(), conduit_id)


def to_donor_gifts(contributions: DataFrame, conduit_id: str = CONDUIT_ID) -> DataFrame:
    """Like ``to_gifts``, but keep only rows that have a person key."""
    # A non-nullable key stops Spark from parsing each name a second time for the null filter it adds before a join.
    key = coalesce(contribution_key(), lit(""))
    return _with_gift_columns(
        contributions.filter(has_contribution_key()), key, conduit_id
    )


def find_hot_donors(gifts: DataFrame) -> dict[int, float]:
    """Find hot ``person_key`` values. The key is recomputed after sampling, so only sampled names are parsed."""
    return find_hot_keys(gifts, [contribution_key()])


def apply_by_donor(
    gifts: DataFrame, transform: Transform, hot_transform: Transform | None = None
) -> DataFrame:
    """Call ``apply_by_key`` with a transform that processes each donor's gifts independently."""
    return apply_by_key(
        gifts, ["person_key"], transform, hot_transform, find_hot_donors(gifts)
    )


def filter_supporting_gifts(gifts: DataFrame) -> DataFrame:
    """Keep gifts with a positive amount and a non-null recipient, whether or not the recipient is registered."""
    return gifts.filter("amount > 0 AND recipient_id IS NOT NULL")


def deduplicate_gifts(gifts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``cycle``, ``sub_id`` and ``columns``, and drop duplicate rows.

    Rows with the same ``cycle`` and ``sub_id`` are exact duplicates, so a plain distinct is enough. Its partial
    aggregation reduces heavily duplicated rows before the shuffle.
    """
    return gifts.select("cycle", "sub_id", *columns).distinct()


def get_committee_names(committees: DataFrame) -> DataFrame:
    """Return the lexicographically smallest registered name for each ``cycle`` and ``recipient_id``."""
    return committees.groupBy("cycle", col("cmte_id").alias("recipient_id")).agg(
        F.min("cmte_nm").alias("cmte_nm")
    )


def with_committee(gifts: DataFrame, committees: DataFrame) -> DataFrame:
    """Add the recipient's name for the gift's cycle. Unknown recipients are dropped; duplicate ids duplicate a gift."""
    committee_lookup = committees.withColumnRenamed("cmte_id", "recipient_id")
    return skew_safe_join(gifts, committee_lookup, ["cycle", "recipient_id"])


def filter_by_zips(gifts: DataFrame, zips: DataFrame) -> DataFrame:
    """Keep gifts whose ``zip5`` matches a ``zip_code`` in ``zips``, without duplicating rows."""
    return skew_safe_join(
        gifts, zips.select(col("zip_code").alias("zip5")), "zip5", "left_semi"
    )


def with_districts(gifts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add district columns, producing one row per gift and district that its ``zip5`` intersects."""
    return skew_safe_join(
        gifts, crosswalk.withColumnRenamed("zip_code", "zip5"), "zip5"
    )


def itemise(gifts: DataFrame, committees: DataFrame) -> DataFrame:
    """Return gifts to registered committees, projected to the report's gift columns."""
    return with_committee(gifts.select(*GIFT_COLUMNS), committees).select(
        "cycle",
        "sub_id",
        "person_key",
        "name",
        "amount",
        "recipient_id",
        "cmte_nm",
        "occupation",
        "employer",
    )


def sort_gifts(gifts: DataFrame) -> DataFrame:
    """Sort gifts by donor name, nulls first. The secondary sort keys let a hot donor's rows span several partitions."""
    return gifts.orderBy(asc_nulls_first("name"), "cycle", "sub_id")


def build_support_edges(gifts: DataFrame) -> DataFrame:
    """Return the distinct ``person_key``, ``recipient_id`` pairs that have a gift with a positive amount."""
    return (
        filter_supporting_gifts(gifts).select("person_key", "recipient_id").distinct()
    )
