"""Apply filers' inserts, amendments and deletes to stored contributions and donor totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from giftatlas.defaults import CURRENT_CYCLE, CYCLES
from giftatlas.operators.filings import apply_updates, summarize_versions
from giftatlas.operators.gifts import to_gifts, deduplicate_gifts
from giftatlas.operators.joins import broadcast_if_small, skew_safe_join
from giftatlas.operators.skew import materialize_if_large
from giftatlas.operators.summary import giving_stats
from giftatlas.plans.inputs import read_donor_gifts, read_gifts
from giftatlas.sources.readers import DataLocation, read_table
from giftatlas.sources.tables import OutputTable, resolve_output_path
from giftatlas.sources.workspace import materialize, release

METRIC_COLUMNS = ("total", "largest", "gifts")


def merge_contribution_updates(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    output: str | None = None,
) -> DataFrame:
    """Merge all inserts, updates and deletes into a cycle's contributions, and write the result as a table.

    The inputs are not modified. The merged table atomically replaces the one at ``output``.
    """
    contributions = read_table(spark, data, f"contributions_{cycle}")
    merged = apply_updates(
        contributions, read_table(spark, data, "contribution_updates")
    )
    return OutputTable(
        spark, resolve_output_path(spark, output, "merged-contributions")
    ).replace(merged)


def _compute_donor_totals(gifts: DataFrame) -> DataFrame:
    return giving_stats(gifts.filter("person_key IS NOT NULL"), ["person_key"]).toDF(
        "person_key", *METRIC_COLUMNS
    )


def _diff_donor_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return donors whose metrics differ, with ``old_`` and ``new_`` columns that are null where that side has no row."""
    sides = {"old": old_df, "new": new_df}
    old_df, new_df = (
        df.select("person_key", struct(*METRIC_COLUMNS).alias(side))
        for side, df in sides.items()
    )
    return (
        old_df.join(new_df, "person_key", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "person_key",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in METRIC_COLUMNS
                for side in sides
            ),
        )
    )


def refresh_donor_totals(
    spark: SparkSession,
    data: DataLocation,
    *,
    cycle: int = CURRENT_CYCLE,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored per-donor totals, and return the donors whose metrics the updates change.

    The first run initializes the table with the pre-update totals. Each run then recomputes only the donors affected by
    an update, upserts those whose stored metrics differ, and deletes those with no remaining rows. The refresh is
    idempotent: rerunning with the same updates returns the same rows and leaves the totals unchanged. The updates table
    must be append-only between runs.

    Totals are stored in ``<output>/totals/current``, and the diff in ``<output>/changed/current``.
    """
    output_dir = resolve_output_path(spark, output, "donor-totals")
    table = OutputTable(spark, f"{output_dir}/totals", key=["person_key"])
    base_gifts = deduplicate_gifts(
        read_donor_gifts(spark, data, [cycle]), "person_key", "amount"
    )
    base_gifts = materialize(base_gifts.drop("cycle"), "filed")
    if not table.exists():
        table.upsert(_compute_donor_totals(base_gifts))

    updates = to_gifts(read_table(spark, data, "contribution_updates"))
    superseded = base_gifts.join(
        broadcast_if_small(updates.select("sub_id").distinct()), "sub_id", "left_semi"
    )
    affected_keys = materialize(
        superseded.select("person_key").union(updates.select("person_key")).distinct(),
        "touched-donors",
    )
    affected_gifts = materialize_if_large(
        skew_safe_join(base_gifts, affected_keys, "person_key", "left_semi"),
        "affected-gifts",
    )
    new_totals = materialize(
        _compute_donor_totals(apply_updates(affected_gifts, updates)), "current-totals"
    )

    changes = OutputTable(spark, f"{output_dir}/changed").replace(
        _diff_donor_totals(_compute_donor_totals(affected_gifts), new_totals)
    )
    stale_totals = _diff_donor_totals(
        table.read().join(broadcast_if_small(affected_keys), "person_key", "left_semi"),
        new_totals,
    )
    new_metric_exprs = (f"new_{name} AS {name}" for name in METRIC_COLUMNS)
    table.upsert(
        stale_totals.selectExpr("person_key", *new_metric_exprs),
        stays="gifts IS NOT NULL",
    )
    release(base_gifts, affected_keys, affected_gifts, new_totals)
    return changes


def latest_amendments(
    spark: SparkSession, data: DataLocation, *, cycles: Sequence[int] = CYCLES
) -> DataFrame:
    """Return the latest filed version of each transaction, with its version count and originally reported amount.

    Versions are grouped by filer and transaction ID. A row missing either key is treated as a separate transaction.
    """
    return summarize_versions(read_gifts(spark, data, cycles), "amount").selectExpr(
        "cycle",
        "latest.sub_id",
        "cmte_id",
        "tran_id",
        "latest.file_num",
        "latest.amount",
        "versions",
        "earliest.amount AS first_amount",
    )
