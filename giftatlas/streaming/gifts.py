"""Streaming jobs that emit individual gifts as they arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
)

from giftatlas.defaults import CURRENT_CYCLE, DISTRICT, STATE
from giftatlas.functions.dates import utc_date
from giftatlas.functions.people import campaign_key
from giftatlas.operators.gifts import to_donor_gifts, to_gifts
from giftatlas.operators.joins import broadcast_if_small, many_to_many_join
from giftatlas.plans.inputs import read_committee_names, materialize_district_zips
from giftatlas.sources.readers import DataLocation, read_stream
from giftatlas.sources.tables import OutputTable, resolve_output_path
from giftatlas.sources.workspace import materialize, release
from giftatlas.streaming.ledger import AppendOnlyStore
from giftatlas.streaming.runner import append_rows, deduplicate_stream, for_each_batch


def stream_district_gifts(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT,
    cycle: int = CURRENT_CYCLE,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append a district's gifts to registered committees as filings arrive, deduplicated by ``sub_id``.

    Deduplication runs last, so the state store holds only the IDs of in-district gifts.
    """
    zips = materialize_district_zips(spark, data, state, district).toDF("zip5")
    gifts = (
        to_gifts(read_stream(spark, data, f"contributions_{cycle}", files_per_batch))
        .join(broadcast_if_small(zips), "zip5", "left_semi")
        .join(
            broadcast_if_small(read_committee_names(spark, data, [cycle])),
            "recipient_id",
        )
        .select(
            "sub_id", "person_key", "recipient_id", "cmte_nm", "amount", "gift_date"
        )
    )
    return append_rows(
        deduplicate_stream(gifts, "sub_id"),
        resolve_output_path(spark, output, "district-gifts"),
    )


def _date_bucket(date: Column | str, max_days: int) -> Column:
    """Bucket dates so that two gifts at most ``max_days`` apart fall in the same or adjacent buckets."""
    return floor(unix_date(date) / (max_days + 1))


def _build_alerts(
    campaign_gifts: DataFrame, committee_gifts: DataFrame, max_days: int
) -> DataFrame:
    """Join each campaign gift to the same donor's committee gifts made up to ``max_days`` days later.

    Each input is first filtered by ``side``. The join key includes the date bucket, which limits the fan-out for
    donors with many gifts.
    """
    buckets = sequence(
        _date_bucket("given_on", max_days),
        _date_bucket(date_add("given_on", max_days), max_days),
    )
    campaign_gifts = (
        campaign_gifts.filter("side = 'campaign'")
        .selectExpr(
            "receipt_id",
            "person_key",
            "amount AS campaign_amount",
            "gift_date AS given_on",
        )
        .withColumn("period", explode(buckets))
    )
    committee_gifts = (
        committee_gifts.filter("side = 'committee'")
        .selectExpr(
            "sub_id",
            "person_key",
            "recipient_id",
            "amount AS other_amount",
            "gift_date",
        )
        .withColumn("period", _date_bucket("gift_date", max_days))
    )
    return (
        many_to_many_join(committee_gifts, campaign_gifts, ["person_key", "period"])
        .withColumn("days_after", datediff("gift_date", "given_on"))
        .filter(col("days_after").between(0, max_days))
        .select(
            "receipt_id",
            "sub_id",
            "person_key",
            "recipient_id",
            "campaign_amount",
            "other_amount",
            "days_after",
        )
    )


def stream_supporter_gift_alerts(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    max_days: int = 30,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append an alert whenever a donor gives to a committee up to ``max_days`` days after giving to the campaign.

    Either gift may arrive first, and arbitrarily late, so every gift must be retained. That is too much state for a
    stream-stream join. Gifts go to a narrow append-only store partitioned by date bucket instead, where each
    micro-batch looks up only its own donors in the same and adjacent buckets.
    """
    campaign_gifts = read_stream(
        spark, data, "campaign_donations", files_per_batch
    ).withColumns(
        {
            "side": lit("campaign"),
            "person_key": campaign_key(),
            "gift_date": utc_date("donated_at"),
        }
    )
    committee_gifts = to_donor_gifts(
        read_stream(spark, data, f"contributions_{cycle}", files_per_batch)
    )
    gifts = (
        campaign_gifts.unionByName(
            committee_gifts.withColumn("side", lit("committee")),
            allowMissingColumns=True,
        )
        .select(
            "side",
            "receipt_id",
            "sub_id",
            "person_key",
            "recipient_id",
            "amount",
            "gift_date",
        )
        .filter("person_key IS NOT NULL AND amount > 0 AND gift_date IS NOT NULL")
    )
    folder = resolve_output_path(spark, output, "alerts")
    store = AppendOnlyStore(spark, f"{folder}/ledger", "person_key")
    table = OutputTable(spark, f"{folder}/table")

    def process_batch(batch: DataFrame, version: int) -> None:
        incoming = materialize(
            batch.distinct().withColumn("part", _date_bucket("gift_date", max_days)),
            "arrived",
        )
        seen = materialize(
            store.find(incoming, before=version, reach=1).distinct(), "remembered"
        )
        # An alert is emitted when the second of its two gifts arrives, so deduplicating gifts prevents repeat alerts.
        new = (
            incoming
            if seen.isEmpty()
            else materialize(incoming.subtract(seen), "unseen")
        )
        table.append(
            _build_alerts(seen.union(new), new, max_days).union(
                _build_alerts(new, seen, max_days)
            ),
            version,
        )
        store.add(new, version)
        release(incoming, seen, new)

    for_each_batch(gifts, folder, process_batch)
    empty_df = spark.createDataFrame([], gifts.schema)
    return (
        table.read() if table.exists() else _build_alerts(empty_df, empty_df, max_days)
    )
