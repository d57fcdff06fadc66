"""Streaming jobs that maintain running totals of receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    current_timestamp,
    isnotnull,
    when,
)

from giftatlas.defaults import CURRENT_CYCLE, DISTRICT, STATE
from giftatlas.functions.dates import utc_date
from giftatlas.functions.gifts import money_sum, money_sum_or_zero
from giftatlas.functions.people import zip5
from giftatlas.operators.gifts import to_gifts
from giftatlas.operators.joins import broadcast_if_small
from giftatlas.plans.inputs import materialize_district_zips
from giftatlas.sources.readers import DataLocation, read_stream
from giftatlas.sources.tables import resolve_output_path
from giftatlas.streaming.runner import (
    deduplicate_stream,
    upsert_aggregate,
    upsert_running_totals,
    prune_superseded_rows,
)


def stream_campaign_daily_receipts(
    spark: SparkSession,
    data: DataLocation,
    *,
    state: str = STATE,
    district: str = DISTRICT,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the campaign's in-district and out-of-district receipts per UTC day. Late gifts update past days."""
    zips = materialize_district_zips(spark, data, state, district)
    gifts = (
        read_stream(spark, data, "campaign_donations", files_per_batch)
        .filter("donated_at IS NOT NULL AND amount IS NOT NULL")
        .join(broadcast_if_small(zips), zip5("donor_zip") == col("zip_code"), "left")
        .withColumns(
            {"gift_date": utc_date("donated_at"), "in_district": isnotnull("zip_code")}
        )
        .select("receipt_id", "amount", "gift_date", "in_district")
    )
    daily_totals = (
        deduplicate_stream(gifts, "receipt_id")
        .groupBy("gift_date", "in_district")
        .agg(
            count("*").alias("gifts"),
            money_sum("amount").alias("total"),
            F.max("amount").alias("largest"),
        )
    )
    return upsert_aggregate(
        daily_totals,
        resolve_output_path(spark, output, "daily-receipts"),
        ["gift_date", "in_district"],
    )


def _resolve_version_changes(versions: DataFrame) -> DataFrame:
    """For each contribution in a micro-batch, return its latest version before (``old``) and after (``new``) the batch.

    The state store holds a contribution's versions with the timestamp of the batch that delivered each. Spark records
    that timestamp before a batch starts, so it is the same when the batch is replayed.
    """
    arrivals = prune_superseded_rows(versions, "sub_id", "update_id").selectExpr(
        "sub_id",
        "struct(struct(update_id, recipient_id, amount) AS version, current_timestamp() AS batch) AS arrival",
    )
    history = arrivals.groupBy("sub_id").agg(collect_set("arrival").alias("arrivals"))
    previous = F.filter("arrivals", lambda arrival: arrival["batch"] != col("batch"))
    history = history.withColumn("batch", current_timestamp())
    return history.select(
        array_max(previous["version"]).alias("old"),
        array_max("arrivals.version").alias("new"),
    )


def _totals(df: DataFrame) -> DataFrame:
    return df.groupBy("recipient_id").agg(
        F.sum("row_count").alias("row_count"),
        money_sum_or_zero("total").alias("total"),
        F.sum("updated_rows").alias("updated_rows"),
    )


def _compute_recipient_deltas(decisions: DataFrame) -> DataFrame:
    """Compute the change in each recipient's totals from retracting the old versions and adding the new ones."""
    changelog = decisions.filter("old IS DISTINCT FROM new").selectExpr(
        "stack(2, -1, old, 1, new) AS (sign, version)"
    )
    return _totals(
        changelog.filter("version.recipient_id IS NOT NULL").selectExpr(
            "version.recipient_id",
            "sign AS row_count",
            "sign * version.amount AS total",
            "if(version.update_id IS NULL, 0, sign) AS updated_rows",
        )
    )


def stream_corrected_receipts(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each recipient's total as inserts, updates and deletes arrive in any order.

    The first batch loads all filed rows, as versions older than any update. A deleted row stays in the state as a
    tombstone with a null recipient, so that an older update cannot restore it. Later batches look up only the
    contributions they contain and apply deltas to the totals. A recipient with no rows left is removed from the table.
    """
    filed_gifts = to_gifts(read_stream(spark, data, f"contributions_{cycle}"))
    updates = to_gifts(
        read_stream(spark, data, "contribution_updates", files_per_batch)
    )
    updates = updates.withColumn(
        "recipient_id", when(~col("is_deleted"), col("recipient_id"))
    )
    versions = updates.unionByName(filed_gifts, allowMissingColumns=True)
    return upsert_running_totals(
        _resolve_version_changes(
            versions.select("sub_id", "update_id", "recipient_id", "amount")
        ),
        resolve_output_path(spark, output, "corrected-receipts"),
        ["recipient_id"],
        _compute_recipient_deltas,
        lambda totals: _totals(totals).filter("row_count > 0"),
    )
