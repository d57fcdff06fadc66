"""Name parsing and join keys for matching people across sources.

The sources share no person id, so each is keyed by lowercase ``zip+first+last``. The exact key applies no
trimming or other normalization; the cleaned key trades that strictness for a higher match rate.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    instr,
    lit,
    lower,
    ltrim,
    substr,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

# Placeholder values that donors enter when they have no employer.
EMPLOYER_PLACEHOLDERS = ("", "RETIRED", "NOT EMPLOYED", "SELF-EMPLOYED", "NONE")


def zip5(zip_code: Column | str) -> Column:
    """Return the first five characters of a ZIP code, without padding or validation."""
    return substring(zip_code, 1, 5)


def is_zip5(text: Column) -> Column:
    """Check whether the text is exactly five ASCII digits; false for null."""
    return coalesce(text.rlike(r"\A[0-9]{5}\z"), lit(False))


def first_name(name: Column | str) -> Column:
    """Extract the word after the first ``", "`` in ``LAST, FIRST M``; null if that separator is missing."""
    comma_pos = instr(name, ", ")
    return when(comma_pos > 0, substring_index(substr(name, comma_pos + 2), " ", 1))


def last_name(name: Column | str) -> Column:
    """Extract the text before the first space or comma in ``LAST, FIRST M``."""
    return substring_index(substring_index(name, ",", 1), " ", 1)


def person_key(
    zip_code: Column | str, first: Column | str, last: Column | str
) -> Column:
    """Build the lowercase ``zip+first+last`` join key; null if any component is null."""
    separator = lit("+")
    return lower(concat(zip_code, separator, first, separator, last))


def contribution_key() -> Column:
    """Build the person key for a contribution row from the truncated ZIP and the first word of each name part."""
    return person_key(zip5("zip_code"), first_name("name"), last_name("name"))


def has_contribution_key() -> Column:
    """Check whether a contribution row has a non-null key, using a predicate that can be pushed down to the scan."""
    return col("zip_code").isNotNull() & col("name").contains(", ")


def voter_key() -> Column:
    """Build the person key for a voter row from the full field values."""
    return person_key("rzip5", "firstname", "lastname")


def contact_key() -> Column:
    """Build the person key for a contact row from the full field values."""
    return person_key("zip", "firstname", "lastname")


def campaign_key() -> Column:
    """Build the person key for a contribution to the campaign from the full field values."""
    return person_key("donor_zip", "donor_first_name", "donor_last_name")


def zip_from_key(key: Column | str) -> Column:
    """Extract the ZIP code from a person key: the text before the first ``+``."""
    return substring_index(key, "+", 1)


def name_from_key(key: Column | str) -> Column:
    """Extract the name from a person key: the text after the first ``+``."""
    return substr(key, instr(key, "+") + 1)


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase free text; null if the result is empty."""
    return when(trim(text) != "", upper(trim(text)))


def firm(employer: Column | str) -> Column:
    """Trim and uppercase an employer name; null if it is missing or a placeholder."""
    normalized = upper(trim(employer))
    return when(~normalized.isin(*EMPLOYER_PLACEHOLDERS), normalized)


def first_word(text: Column | str) -> Column:
    """Return the first non-empty space-separated word."""
    return substring_index(ltrim(text), " ", 1)
