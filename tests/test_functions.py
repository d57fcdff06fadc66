import datetime
import re
import unicodedata
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, timestamp_micros

from giftatlas.functions import cleaning, dates, gifts, people


def evaluate_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_cases(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_person_key_from_reported_name(spark):
    def build_key(name):
        return people.person_key(
            people.zip5(lit("010011234")),
            people.first_name(name),
            people.last_name(name),
        )

    cases = {
        "DOE, JANE M": "01001+jane+doe",
        "O'NEIL-RAY, JO": "01001+jo+o'neil-ray",
        "VAN DYKE, ANN": "01001+ann+van",
        "DOE, JR., JOHN": "01001+jr.,+doe",
        "DOE,  JANE": "01001++doe",
        " DOE, JANE": "01001+jane+",
        "MUÑOZ, JOSÉ M": "01001+josé m+muñoz",
        "DOE, ": "01001++doe",
        "DOE,JANE": None,
        None: None,
    }
    assert_cases(spark, build_key, cases)


@settings(max_examples=3, deadline=None, derandomize=True)
@given(st.lists(st.text("A, é\n𝒜", max_size=8), min_size=100, max_size=100))
def test_name_parts_match_reference_regexes(spark, names):
    def parse_name(name):
        first_name_match = re.search(", ([^ ]*)", name)
        return [first_name_match and first_name_match[1], re.match("[^ ,]*", name)[0]]

    actual = evaluate_column_function(
        spark,
        lambda name: array(people.first_name(name), people.last_name(name)),
        names,
    )
    assert actual == [parse_name(name) for name in names]


def test_memo_recipient_extracts_first_id_at_any_position(spark):
    cases = {
        "FOR (C12)": "C12",
        "PAC2020 (C1)": "C2020",
        "c12": None,
        "": None,
        None: None,
        "x" * 9000 + "C7": "C7",
    }
    assert_cases(spark, gifts.memo_recipient, cases)


def test_gift_label_formats_amounts_without_trailing_zeros_or_exponent(spark):
    cases = {
        "250.50": "$250.5 X",
        "100": "$100 X",
        "0": "$0 X",
        "-25": "$-25 X",
        "0.05": "$0.05 X",
    }
    decimal_cases = {Decimal(amount): label for amount, label in cases.items()} | {
        Decimal("1E7"): "$10000000 X",
        None: None,
    }
    assert_cases(
        spark,
        lambda amount: gifts.gift_label(amount, lit("X")),
        decimal_cases,
        "decimal(18,2)",
    )


def test_firm_is_null_when_there_is_no_employer(spark):
    assert_cases(
        spark,
        people.firm,
        {" acme ": "ACME", "Retired ": None, " ": None, None: None, "\tNONE": "\tNONE"},
    )


def test_clean_zip_restores_leading_zeros(spark):
    cases = {
        "1001": "01001",
        "10011234": "01001",
        "01001-1234": "01001",
        " 123456": "00012",
        "1234567890": "12345",
    }
    assert_cases(
        spark,
        cleaning.clean_zip,
        cases | {"Q9Z 0X0": "00009", "none": None, None: None},
    )


def test_plain_letters_matches_nfd_normalization_for_every_character(spark):
    characters = [
        chr(code_point)
        for code_point in range(1, 0x30000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    expected = [
        re.sub("[^a-z]", "", unicodedata.normalize("NFD", text).lower())
        for text in texts
    ]
    assert evaluate_column_function(spark, cleaning.plain_letters, texts) == expected


def test_firm_stem_ignores_legal_suffix_and_punctuation(spark):
    cases = {
        "ACME, INC.": "ACME",
        "A.C.M.E. LLC": "ACME",
        "ZINC": "ZINC",
        "CAFÉ & SON": "CAFEANDSON",
        "--": "--",
    }
    assert_cases(spark, cleaning.firm_stem, cases)


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        86_399_999_999: datetime.date(1970, 1, 1),
        86_400_000_000: datetime.date(1970, 1, 2),
    }
    cases[-1] = datetime.date(1969, 12, 31)
    assert_cases(
        spark, lambda micros: dates.utc_date(timestamp_micros(micros)), cases, "bigint"
    )
