"""Column expressions for contributions: recipient resolution, amounts and report labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_substr,
    rtrim,
    try_divide,
    when,
)

from giftatlas.defaults import COMMITTEE_ID_PATTERN, CONDUIT_ID

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def memo_recipient(memo: Column | str, pattern: str = COMMITTEE_ID_PATTERN) -> Column:
    """Extract the first committee id in a memo, or null. Matches anywhere, so ``PAC2020 (C1)`` yields ``C2020``."""
    return regexp_substr(memo, lit(pattern))


def recipient_id(
    conduit_id: str = CONDUIT_ID, pattern: str = COMMITTEE_ID_PATTERN
) -> Column:
    """Resolve a contribution's recipient: the filer, or the committee named in the memo if the filer is the conduit."""
    filer_id = col("cmte_id")
    return when(filer_id == conduit_id, memo_recipient("memo_text", pattern)).otherwise(
        filer_id
    )


def gift_label(amount: Column, committee_name: Column | str) -> Column:
    """Format an amount and committee as ``$250.5 NAME``, without trailing decimal zeros; null if either is null."""
    amount_text = rtrim(
        rtrim(amount.cast(AMOUNT_TYPE).cast("string"), lit("0")), lit(".")
    )
    return concat(lit("$"), amount_text, lit(" "), committee_name)


def employment_label(occupation: Column | str, employer: Column | str) -> Column:
    """Format ``OCCUPATION/EMPLOYER`` with a leading space; null if either input is null."""
    return concat(lit(" "), occupation, lit("/"), employer)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts as an exact decimal; null if the group has no non-null amounts."""
    return F.sum(amount).cast(TOTAL_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum amounts as an exact decimal; 0 if the group has no non-null amounts."""
    return money_or_zero(F.sum(amount))


def share(part: Column | str, total: Column | str) -> Column:
    """Compute ``part / total`` as a double to avoid the precision loss of decimal division; null if ``total`` is 0."""
    part, total = (
        col(value) if isinstance(value, str) else value for value in (part, total)
    )
    return try_divide(part.cast("double"), total.cast("double"))
