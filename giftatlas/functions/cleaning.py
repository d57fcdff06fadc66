"""Normalize names and ZIP codes for matching: strip accents and punctuation, fold case and restore leading zeros."""

import functools
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

from giftatlas.functions.people import first_word, person_key

# Legal entity suffixes that donors include inconsistently in company names.
LEGAL_SUFFIXES = (
    "CO",
    "COMPANY",
    "CORP",
    "CORPORATION",
    "INC",
    "INCORPORATED",
    "LLC",
    "LLP",
    "LP",
    "LTD",
    "PC",
    "PLLC",
)


@functools.cache
def accented_letters() -> dict[str, str]:
    """Map each non-ASCII character whose canonical decomposition contains a letter a-z to that base letter."""
    base_letters = {}
    for character in map(chr, range(0x80, 0x10000)):
        if unicodedata.decomposition(character):
            base = re.sub("[^a-z]", "", unicodedata.normalize("NFD", character).lower())
            if base:
                base_letters[character] = base
    return base_letters


def _strip_accents(text: Column | str) -> Column:
    accent_map = accented_letters()
    has_non_ascii = octet_length(text) > F.length(text)
    return coalesce(
        when(
            has_non_ascii,
            translate(text, "".join(accent_map), "".join(accent_map.values())),
        ),
        text,
    )


def plain_letters(text: Column | str) -> Column:
    """Strip accents, lowercase and keep only the letters a-z. Returns an empty string if there are none."""
    return lower(regexp_replace(_strip_accents(text), "[^A-Za-z]+", ""))


def firm_stem(firm: Column | str) -> Column:
    """Uppercase a company name and strip its legal suffix, accents, spaces and punctuation.

    Falls back to the original name if the result is empty.
    """
    base_name = regexp_replace(
        upper(_strip_accents(firm)), rf"[ ,]+({'|'.join(LEGAL_SUFFIXES)})\.?\z", ""
    )
    stem = regexp_replace(
        replace(base_name, lit("&"), lit("AND")), r"[^\p{L}\p{Nd}]+", ""
    )
    return coalesce(nullif(stem, lit("")), firm)


def street(address: Column | str) -> Column:
    """Normalize an address to uppercase alphanumeric tokens separated by single spaces."""
    return trim(regexp_replace(upper(address), r"[^\p{L}\p{Nd}]+", " "))


def clean_zip(zip_code: Column | str) -> Column:
    """Extract a five-digit ZIP from the first run of digits, restoring leading zeros; null if there are no digits."""
    digits = regexp_extract(zip_code, "[0-9]+", 0)
    length = F.length(digits)
    return when(length > 5, substring(lpad(digits, 9, "0"), 1, 5)).when(
        length > 0, lpad(digits, 5, "0")
    )


def clean_surname(name: Column | str) -> Column:
    """Extract and normalize the text before the first comma of ``LAST, FIRST M``."""
    return plain_letters(substring_index(name, ",", 1))


def clean_given_name(name: Column | str) -> Column:
    """Extract and normalize the first word after the comma of ``LAST, FIRST M``; null if there is no comma."""
    comma_pos = instr(name, ",")
    return when(comma_pos > 0, plain_letters(first_word(substr(name, comma_pos + 1))))


def cleaned_contribution_key() -> Column:
    """Build the normalized person key for a contribution row. Name parts without letters become empty strings."""
    return person_key(
        clean_zip("zip_code"), clean_given_name("name"), clean_surname("name")
    )


def cleaned_voter_key() -> Column:
    """Build the normalized person key for a voter row. Name parts without letters become empty strings."""
    return person_key(
        clean_zip("rzip5"),
        plain_letters(first_word("firstname")),
        plain_letters("lastname"),
    )
