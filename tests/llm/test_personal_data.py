"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from giftatlas.llm import jobs
from giftatlas.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from tests.helpers import get_physical_plan
from tests.llm.texts import (
    assert_clashing_columns_survive,
    assert_no_python_udfs,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn_check(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_personal_data(spark, texts, *args):
    return find_personal_data(
        spark.createDataFrame([(text,) for text in texts], "text string"), *args
    ).collect()


def test_sample_matches_reference_regexes(spark, small, sample_documents):
    result_df = jobs.personal_data_spans(spark, small.path)
    assert_no_python_udfs([get_physical_plan(result_df)])
    rows = result_df.collect()
    assert len(rows) == len(sample_documents)
    for row in rows:
        spans = plain_spans(sample_documents.text[row.doc_id])
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            row.spans.count(kind) for kind in REFERENCE_DETECTORS
        ]


def test_random_fragments_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "a@b.cd",
        "10.0.0.255",
        "256",
        "007",
        "version ",
    ]
    fragments += [*"._-@+ \n1x😀é"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)
    ] + ["a@b.c_d@e.f"]
    actual = [
        [span[:3] for span in row.spans]
        for row in collect_personal_data(spark, texts, BASE_RECOGNIZERS)
    ]
    assert actual == list(map(plain_spans, texts))


def test_validates_matches_by_checksum_and_context(spark):
    expected_redactions = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": "pay <IBAN> NOW",
        "pay DE89370400440532013000.": "pay <IBAN>.",
        "pay DE89370400440532013001.": None,
        "SSN: 123-45-6789": "SSN: <SSN>",
        "part 123-45-6789": None,
        "SSN: 000-45-6789": None,
        "routing 123456780": "routing <ROUTING>",
        "routing 123456789": None,
        "Téléphone (555) 010-0199": "Téléphone <LOCAL_PHONE>",
        "sizes 555-010-0199": None,
        "from 2001:db8::1 at 10:30:15": "from <IPV6> at 10:30:15",
    }
    rows = collect_personal_data(spark, expected_redactions)
    assert [row.redacted for row in rows] == [
        redacted or text for text, redacted in expected_redactions.items()
    ]


def test_context_adjusts_scores_but_keeps_base_spans(spark):
    rows = collect_personal_data(
        spark,
        [
            "server 1.2.3.4",
            "at 1.2.3.4",
            "version 1.2.3.4",
            "server" + " " * 50 + "1.2.3.4",
        ],
    )
    assert [row.spans[0].score for row in rows] == [1.0, 0.7, 0.5, 0.7]


def test_redaction_counts_code_points_and_merges_overlaps(spark):
    rows = collect_personal_data(
        spark, ["😀é a@b.cd\ufeff!", "\ufeffto x@10.0.0.1.org, 1.1.1.1", "a@b.cd"]
    )
    assert [row.redacted for row in rows] == [
        "😀é <EMAIL>\ufeff!",
        "\ufeffto <EMAIL>, <IP>",
        "<EMAIL>",
    ]


def test_very_long_texts(spark):
    long_runs_text = (
        "1 " * 200_000 + "a" * 400_000 + " @ " + "9" * 200_000 + " b@c" + ".d" * 50_000
    )
    many_emails_text = "é a@b.cd" * 20_000
    long_runs_row, many_emails_row = collect_personal_data(
        spark, [long_runs_text, many_emails_text]
    )
    assert [(span.kind, span.end) for span in long_runs_row.spans] == [
        ("email", len(long_runs_text))
    ]
    assert many_emails_row.redacted == "é <EMAIL>" * 20_000


def test_edge_case_rows(spark):
    df = with_clashing_columns(
        spark.createDataFrame([(None, 1), ("", 2), ("", 2)], "text string, spans int")
    )
    rows = find_personal_data(df).collect()
    assert [(row.spans, row.redacted) for row in rows] == [
        ([], None),
        ([], ""),
        ([], ""),
    ]
    assert_clashing_columns_survive(rows)
    assert find_personal_data(df.limit(0)).isEmpty()
