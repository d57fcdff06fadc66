"""Parse contribution records from bulk files and apply later updates to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    expr,
    get,
    lit,
    nullif,
    size,
    split,
    struct,
    when,
)

from giftatlas.functions.gifts import AMOUNT_TYPE
from giftatlas.operators.ordered import top_k
from giftatlas.operators.skew import apply_by_key
from giftatlas.sources.schemas import CONTRIBUTIONS_SCHEMA

STATUS_OK = "ok"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def _parse_id(text: Column) -> Column:
    return _null_unless_matches(text, "[0-9]+").try_cast("bigint")


def _parse_amount(text: Column) -> Column:
    return _null_unless_matches(text, r"-?[0-9]{1,16}(\.[0-9]{1,2})?").cast(AMOUNT_TYPE)


def _parse_date(text: Column) -> Column:
    """Parse an ``MMDDYYYY`` date, returning null if it is invalid or before 1900."""
    iso_date = concat_ws("-", text.substr(5, 4), text.substr(1, 2), text.substr(3, 2))
    return when(
        text.rlike(r"\A[0-9]{4}(19|[2-9][0-9])[0-9]{2}\z"), iso_date.try_cast("date")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``|``-delimited ``line`` column, adding a ``status`` and the typed contribution columns.

    The status is ``ok`` or the first validation error; all typed columns of an invalid line are null. Bulk files
    have no quoting or escaping, so quotes and backslashes are literal characters. Empty fields become null.
    """
    fields = col("_fields")
    raw_cols = {
        name: nullif(get(fields, index), lit(""))
        for index, name in enumerate(CONTRIBUTIONS_SCHEMA.names)
    }
    typed_cols = {
        "sub_id": _parse_id(raw_cols["sub_id"]),
        "file_num": _parse_id(raw_cols["file_num"]),
        "transaction_dt": _parse_date(raw_cols["transaction_dt"]),
        "transaction_amt": _parse_amount(raw_cols["transaction_amt"]),
    }

    def is_malformed(name: str) -> Column:
        return raw_cols[name].isNotNull() & col(name).isNull()

    status = (
        when(size(fields) != len(raw_cols), "field_count")
        .when(raw_cols["cmte_id"] == "CMTE_ID", "header")
        .when(col("sub_id").isNull() | is_malformed("file_num"), "bad_id")
        .when(is_malformed("transaction_dt"), "bad_date")
        .when(is_malformed("transaction_amt"), "bad_amount")
        .otherwise(STATUS_OK)
    )
    is_valid = col("status") == STATUS_OK
    output_cols = [
        when(is_valid, col(name) if name in typed_cols else raw_cols[name]).alias(name)
        for name in raw_cols
    ]
    return (
        lines.withColumn("_fields", split("line", r"\|"))
        .withColumns(typed_cols)
        .withColumn("status", status)
        .select(*lines.columns, "status", *output_cols)
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` for each ``sub_id``, regardless of arrival order."""
    return top_k(updates, ["sub_id"], [desc("update_id")], 1).select(*updates.columns)


def apply_updates(base_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply whole-row upserts and deletes, returning one row per remaining ``sub_id`` with the columns of ``base_df``.

    An existing row is treated as older than any update, so a single shuffle also deduplicates both inputs.
    """
    changes = updates.select(*base_df.columns, "update_id", "is_deleted")
    versions = base_df.withColumn("is_deleted", lit(False)).unionByName(
        changes, allowMissingColumns=True
    )
    return (
        get_latest_updates(versions).filter(~col("is_deleted")).select(*base_df.columns)
    )


def summarize_versions(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``cycle``, ``cmte_id``, ``tran_id``, ``versions``, ``earliest`` and ``latest`` for each transaction.

    Versions of a transaction share a cycle, filer id and transaction id; a row missing either id is its own
    transaction. Versions are ordered by ``file_num``, then ``sub_id``, and returned as structs of both and ``columns``.
    """
    transaction_keys = ["tran_id", "cmte_id", "cycle", "_alone"]
    version_cols = ["file_num", "sub_id", *columns]
    version_struct = struct(*version_cols)
    agg_exprs = [
        count("*").alias("versions"),
        F.min(version_struct).alias("earliest"),
        F.max(version_struct).alias("latest"),
    ]

    def aggregate_versions(subset: DataFrame) -> DataFrame:
        return (
            subset.select(*transaction_keys, *version_cols)
            .distinct()
            .groupBy(*transaction_keys)
            .agg(*agg_exprs)
        )

    fallback_key = expr("if(cmte_id IS NOT NULL AND tran_id != '', NULL, sub_id)")
    return apply_by_key(
        df.withColumn("_alone", fallback_key), transaction_keys, aggregate_versions
    ).drop("_alone")
