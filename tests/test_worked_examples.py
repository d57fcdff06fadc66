"""Test each job's boundary conditions against hand-computed results on small synthetic datasets."""

import datetime
from decimal import Decimal

import pytest

from giftatlas.catalog import jobs
from giftatlas.defaults import CONDUIT_ID
from tests.helpers import assert_same_rows, gift, write_tables

JANE = "01001+jane+doe"


def day(offset):
    """Return the date `offset` days after Monday, 6 January 2020."""
    return datetime.date(2020, 1, 6) + datetime.timedelta(offset)


def make_dated_gift(sub_id, day_offset, amount=10, **columns):
    return gift(sub_id, amount=amount, transaction_dt=day(day_offset), **columns)


def make_earmarked_gift(sub_id, day_offset, memo="FOR ALPHA (C1)", **columns):
    return make_dated_gift(
        sub_id, day_offset, cmte_id=CONDUIT_ID, memo_text=memo, **columns
    )


def make_campaign_donation(receipt_id, day_offset, amount=25, first="Jane"):
    """Build a campaign donation row timestamped 23:59 UTC on the given day."""
    donated_at = datetime.datetime.combine(
        day(day_offset), datetime.time(23, 59), datetime.timezone.utc
    )
    donor_fields = {
        "donor_first_name": first,
        "donor_last_name": "Doe",
        "donor_zip": "01001",
    }
    return {
        "receipt_id": receipt_id,
        "donated_at": donated_at,
        "amount": Decimal(str(amount)),
        **donor_fields,
    }


def voter(sboeid, first="JANE", last="DOE", **columns):
    return {
        "sboeid": sboeid,
        "firstname": first,
        "lastname": last,
        "rzip5": "01001",
        **columns,
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, gifts=(), **tables):
        return jobs()[job](
            spark, write_tables(tmp_path, contributions_2020=gifts, **tables).path
        )

    return run_job


def test_refund_matches_latest_gift_with_sufficient_amount(run):
    gifts = [
        make_dated_gift(1, 0, 100),
        make_dated_gift(3, 5, 50),
        make_dated_gift(2, 5, 50),
        make_dated_gift(4, 6, 49.99),
        make_dated_gift(5, 8, 500),
    ]
    refunds = [
        make_dated_gift(10, 7, -50),
        make_dated_gift(11, 7, -100),
        make_dated_gift(12, 7, -101),
        make_dated_gift(13, 8, -101),
        gift(14, amount=-1),
    ]
    result_df = run("match_refunds", gifts + refunds * 2).select(
        "refund_sub_id", "gift_sub_id", "days_apart"
    )
    assert_same_rows(
        result_df,
        [(10, 2, 2), (11, 1, 7), (12, None, None), (13, 5, 0), (14, None, None)],
    )


def test_double_counts_are_detected_up_to_seven_days_after_conduit_gift(run):
    direct_gifts = [
        make_dated_gift(10, -1),
        make_dated_gift(11, 0),
        make_dated_gift(12, 7),
        make_dated_gift(13, 8),
        make_dated_gift(14, 3, 11),
        make_dated_gift(15, 3, cmte_id="C2"),
    ]
    result_df = run(
        "conduit_double_counts",
        [
            make_earmarked_gift(2, 0),
            make_earmarked_gift(1, 0),
            make_earmarked_gift(1, 0),
            *direct_gifts,
        ],
    )
    assert_same_rows(
        result_df,
        [(2020, 11, 1, JANE, "C1", 10, 0, 2), (2020, 12, 1, JANE, "C1", 10, 7, 2)],
    )


def test_memo_audit_classifies_conduit_memos(run):
    memos = ["ALPHA (C1)", "PAC2020 (C1)", "alpha (c1)", "C2 AND C1", "C9", None]
    committees = [{"cmte_id": "C1"}, {"cmte_id": "C1"}, {"cmte_id": "C2"}]
    result_df = run(
        "conduit_memo_audit",
        [make_earmarked_gift(n, 0, memo) for n, memo in enumerate(memos)],
        committees_2020=committees,
    )
    expected = [
        (1, "C2020", ["C1"], "recoverable"),
        (2, None, ["C1"], "recoverable"),
        (3, "C2", ["C1", "C2"], "ambiguous"),
        (4, "C9", [], "no_recipient"),
        (5, None, [], "no_recipient"),
    ]
    assert_same_rows(result_df.drop("cycle", "amount"), expected)


def test_over_limit_requires_end_of_day_total_above_limit(run):
    amounts = {
        "at": [2800],
        "same day": [3000, -200],
        "over": [2000, 0, 800.01, 0, 100, 0, -500],
    }
    rows = [
        (election, index // 2, amount)
        for election in amounts
        for index, amount in enumerate(amounts[election])
    ]
    gifts = [
        make_dated_gift(n, day_offset, amount, transaction_pgi=election)
        for n, (election, day_offset, amount) in enumerate(rows)
    ]
    expected = [(JANE, "C1", "over", day(1), Decimal("2900.01"), Decimal("2400.01"))]
    assert_same_rows(run("over_limit_donors", gifts * 2), expected)


def test_amendments_keep_latest_filing_and_break_ties_by_highest_sub_id(run):
    versions = [
        (9, None, "T"),
        (1, 5, "T"),
        (2, 5, "T"),
        (2, 5, "T"),
        (8, 4, "T"),
        (3, 1, ""),
        (4, 1, ""),
    ]
    gifts = [
        gift(sub_id, amount=sub_id, file_num=file_num, tran_id=tran_id)
        for sub_id, file_num, tran_id in versions
    ]
    result_df = run("latest_amendments", gifts).select(
        "sub_id", "versions", "first_amount"
    )
    assert_same_rows(result_df, [(2, 4, 9), (3, 1, 3), (4, 1, 4)])


def test_giving_concentration_for_equal_and_unequal_donor_totals(run):
    equal_gifts = [gift(n, f"D{n}, A", 5) for n in range(11)]
    unequal_gifts = [
        gift(20 + n, f"D{n}, A", amount, cmte_id="C2")
        for n, amount in enumerate([10, 20, 30, 140, -5])
    ]
    # Gini coefficient for C2: (-3 * 10 - 20 + 30 + 3 * 140) / (4 * 200)
    expected = [("C1", 11, 55, 5.0, 2 / 11, 0), ("C2", 4, 200, 25.0, 0.7, 0.5)]
    assert_same_rows(run("giving_concentration", equal_gifts + unequal_gifts), expected)


def test_tied_donors_share_lower_rfm_score(run):
    donors = zip("abcde", (0, 1, 2, 3, 4), (10, 10, 10, 20, 30))
    gifts = [
        make_dated_gift(day_offset, day_offset, amount, name=f"{name}, X")
        for name, day_offset, amount in donors
    ]
    result_df = run(
        "donor_rfm_scores",
        [
            *gifts,
            make_dated_gift(8, 0, 1, name="e, X"),
            make_dated_gift(9, 400, 99, name="a, X"),
        ],
    )
    scores_df = result_df.selectExpr(
        "right(person_key, 1)", "recency_score", "frequency_score", "money_score"
    )
    assert_same_rows(
        scores_df,
        [
            ("a", 1, 1, 1),
            ("b", 2, 1, 1),
            ("c", 3, 1, 1),
            ("d", 4, 1, 4),
            ("e", 5, 5, 5),
        ],
    )


def test_streak_spans_cycles_and_ends_at_missed_month(run):
    def make_monthly_gifts(*months):
        return [
            gift(n, transaction_dt=datetime.date(*month, 1 + n))
            for n, month in enumerate(months)
        ]

    gifts_2020 = make_monthly_gifts((2019, 1), (2019, 1), (2019, 3), (2019, 4))
    gifts_2018 = make_monthly_gifts((2018, 11), (2018, 12))
    expected = [
        (JANE, "C1", 10, datetime.date(2018, 11, 1), datetime.date(2019, 1, 1), 3, 4)
    ]
    assert_same_rows(
        run("recurring_gift_streaks", gifts_2020, contributions_2018=gifts_2018),
        expected,
    )


def test_weeks_end_on_sunday_and_gaps_are_zero_filled(run):
    result_df = run(
        "committee_rolling_receipts",
        [
            make_dated_gift(1, 6, 1),
            make_dated_gift(2, 7, 10),
            make_dated_gift(3, 28, -4),
            make_dated_gift(4, 999),
        ],
    )
    weekly_totals = [(1, 1, 1), (10, 11, 11), (0, 11, 11), (0, 11, 11), (-4, 6, 7)]
    assert_same_rows(
        result_df,
        [("C1", day(7 * week), *totals) for week, totals in enumerate(weekly_totals)],
    )


def test_moved_donors_require_one_zip_per_cycle_and_valid_employer(run):
    donors = [("DOE, JANE", "Acme"), ("ROE, RAY", "RETIRED"), ("POE, PAT", "ACME")]
    gifts_2018 = [
        gift(n, name, employer=employer) for n, (name, employer) in enumerate(donors)
    ]
    gifts_2020 = [
        gift(n, name, 20, "02002", employer=employer.upper())
        for n, (name, employer) in enumerate(donors)
    ]
    result_df = run(
        "moved_donors",
        [*gifts_2020, gift(9, "POE, PAT", employer="ACME")],
        contributions_2018=gifts_2018,
    )
    assert_same_rows(result_df, [("jane+doe", "ACME", JANE, "02002+jane+doe", 10, 20)])


def test_current_voter_record_takes_all_fields_from_one_row(run):
    records = [
        ("PURGED", "20200101", "1", "a"),
        ("ACTIVE", "20100101", "10", "b"),
        ("ACTIVE", "20100101", "9", None),
    ]
    voters = [
        voter("V1", **dict(zip(("status", "regdate", "countyvrnumber", "ward"), row)))
        for row in records
    ]
    result_df = run("current_voter_records", voters=voters * 2).select(
        "countyvrnumber", "ward", "records"
    )
    assert_same_rows(result_df, [("9", None, 3)])


def test_burst_allows_seven_day_gap_but_not_eight(run):
    gifts = [
        make_dated_gift(n, day_offset)
        for n, day_offset in enumerate([0, 7, 14, 22, 23, 31, 31, 31])
    ]
    expected = [(JANE, day(0), day(14), 3, 30), (JANE, day(31), day(31), 3, 30)]
    assert_same_rows(
        run("stream_giving_bursts", [*gifts, gifts[3], make_dated_gift(20, 18, -10)]),
        expected,
    )


def test_alert_window_spans_thirty_days_from_utc_donation_date(run):
    gifts = [
        make_dated_gift(1, -1),
        make_dated_gift(2, 0),
        make_dated_gift(3, 30),
        make_dated_gift(4, 31),
        make_dated_gift(5, 2, -10),
    ]
    result_df = run(
        "stream_supporter_gift_alerts",
        gifts * 2,
        campaign_donations=[make_campaign_donation(7, 0)] * 2,
    )
    assert_same_rows(
        result_df, [(7, 2, JANE, "C1", 25, 10, 0), (7, 3, JANE, "C1", 25, 10, 30)]
    )


def test_net_totals_exclude_duplicates_superseded_versions_and_double_counts(run):
    duplicates = [make_dated_gift(1, 50, 1)] * 2
    amendments = [
        make_dated_gift(n, 60, 100 * n, tran_id="T", file_num=n) for n in (2, 3)
    ]
    result_df = run(
        "net_donor_totals",
        [*duplicates, *amendments, make_earmarked_gift(4, 0), make_dated_gift(5, 7)],
    )
    assert_same_rows(result_df, [(2020, JANE, 522, 201, 10, 311)])


def test_voter_links_use_highest_priority_match_even_if_ambiguous(run):
    names = ["DOE, JANE", "O'NEIL, PAT", "MILLER, JON", "ROE, RAY", "NOBODY, ZED"]
    voters = [
        voter("V1"),
        voter("V2", "JANET"),
        voter("V3", "PAT", "ONEIL"),
        voter("V4", "JOHN", "MILLER"),
    ]
    voters += [voter("V5", "RAY", "ROE"), voter("V6", "RAY", "ROE")]
    result_df = run(
        "best_voter_links",
        [gift(n, name) for n, name in enumerate(names)],
        voters=voters,
    )
    expected = [
        ("exact", "V1"),
        ("cleaned", "V3"),
        ("fuzzy", "V4"),
        ("exact", None),
        (None, None),
    ]
    assert_same_rows(result_df.drop("person_key"), expected)


def test_screening_flags_only_definite_anomalies(run):
    amount_cases = [
        gift(n, amount=amount, zip_code=None)
        for n, amount in enumerate([1, 1, 2, 3, 2000, 2000.01])
    ]
    state_cases = [
        gift(10 + n, cmte_id=None, state=state)
        for n, state in enumerate(["NY", " ny", "NJ", ""])
    ]
    tied_state_cases = [
        gift(20 + n, cmte_id=None, zip_code="02002", state=state)
        for n, state in enumerate(["NY", "NJ"])
    ]
    other_cases = [
        make_dated_gift(30, -370, cmte_id=None),
        make_dated_gift(31, -371, cmte_id=None),
        gift(32, cmte_id=None, entity_tp="ORG"),
    ]
    result_df = run(
        "screen_contributions",
        amount_cases
        + state_cases
        + tied_state_cases
        + tied_state_cases[:1]
        + other_cases,
    )
    result_df = result_df.drop("cycle", "recipient_id", "amount")
    expected = [
        (5, 2, 1, 0, 0, 0),
        (31, None, 0, 1, 0, 0),
        (32, None, 0, 0, 1, 0),
        (12, None, 0, 0, 0, 1),
    ]
    assert_same_rows(result_df, expected)


def test_contact_flags_are_reconciled_with_donations(run):
    donations = [
        make_campaign_donation(1, -40),
        make_campaign_donation(2, -10),
        make_campaign_donation(3, 0),
        make_campaign_donation(4, 0, first="New"),
        make_campaign_donation(5, 0, -5, "Ray"),
    ]
    contact_rows = [
        ("1", "Jane", "Y", "Y"),
        ("2", "Jane", "Y", None),
        ("3", "Ray", None, "N"),
        ("4", "Ray", "y", None),
    ]
    columns = ("vanid", "firstname", "donor", "monthlydonor")
    contacts = [
        dict(zip(columns, row), lastname="DOE", zip="01001") for row in contact_rows
    ]
    result_df = run(
        "reconcile_contact_list",
        contacts=contacts * 2,
        campaign_donations=donations * 2,
    )
    expected = [
        ("1", "keep", "Y", 3),
        ("2", "update", "Y", 3),
        ("3", "keep", "N", 0),
        ("4", "update", "N", 0),
    ]
    assert_same_rows(
        result_df.select("vanid", "action", "monthlydonor", "gifts"),
        [*expected, (None, "add", "N", 1)],
    )


def test_gifts_remain_itemized_after_running_total_exceeds_threshold(run):
    donations = [
        make_campaign_donation(1, 0, 200),
        make_campaign_donation(2, 1, 0.01),
        make_campaign_donation(3, 2, -150),
        make_campaign_donation(4, 9, 1),
    ]
    employer_reports = [(1, 2, "OLD"), (2, 2, " NEW "), (3, 5, " "), (4, 10, "LATER")]
    gifts = [
        make_dated_gift(sub_id, day_offset, employer=employer, occupation="CLERK")
        for sub_id, day_offset, employer in employer_reports
    ]
    result_df = run("itemize_campaign_gifts", gifts, campaign_donations=donations * 2)
    expected = [
        (2, "200.01", None, None),
        (3, "50.01", "NEW", day(2)),
        (4, "51.01", "NEW", day(2)),
    ]
    assert_same_rows(
        result_df.selectExpr(
            "receipt_id", "string(total_to_date)", "employer", "reported_on"
        ),
        expected,
    )


def test_single_shared_donor_forms_community_regardless_of_donor_degree(run):
    gifts = [
        gift(n, "WIDE, A" if n < 4 else "NARROW, B", cmte_id=f"C{n}")
        for n in range(1, 6)
    ]
    result_df = run("committee_communities", gifts).select(
        "recipient_id", "community_id"
    )
    assert_same_rows(
        result_df,
        [("C1", "C1"), ("C2", "C1"), ("C3", "C1"), ("C4", "C4"), ("C5", "C4")],
    )


def test_slates_require_five_donors_and_count_large_basket_once(run):
    baskets = (
        [["C1", "C2", "C3", "C4"]] * 3
        + [["C1", "C2", "C3", "C3"], [f"C{n}" for n in range(300)]]
        + [["C4"]] * 5
    )
    donor_committee_pairs = [
        (donor, committee)
        for donor, basket in enumerate(baskets)
        for committee in basket
    ]
    gifts = [
        gift(sub_id, f"D{donor}, A", cmte_id=committee)
        for sub_id, (donor, committee) in enumerate(donor_committee_pairs)
    ]
    refund = gift(-1, "D3, A", amount=-10, cmte_id="C4")
    assert_same_rows(
        run("frequent_committee_slates", [*gifts, refund]), [("C1,C2,C3", 3, 5, 4.0)]
    )


def test_backtest_scores_use_only_data_before_each_cutoff(run):
    # Day 86 is 1 April 2020, and day 176 is the last day of that quarter.
    gifts = [
        make_dated_gift(1, 85, 30),
        make_dated_gift(1, 85, 30),
        make_dated_gift(2, 85, 40, name="DOE, ANN"),
        make_dated_gift(3, 86, 99, name="DOE, BO"),
    ]
    donations = [
        make_campaign_donation(1, 176),
        make_campaign_donation(1, 176),
        make_campaign_donation(2, 86, 5),
        make_campaign_donation(3, 200),
        make_campaign_donation(4, 90, -5, first="Ann"),
    ]
    later_cutoff_rows = [
        (datetime.date(2020, month, 1), decile, 1, 0, 0, None)
        for month in (7, 10)
        for decile in (1, 6)
    ]
    expected = [
        (day(86), 1, 1, 0, 0, 0.0),
        (day(86), 6, 1, 1, 30, 2.0),
        *later_cutoff_rows,
    ]
    assert (
        sorted(run("prospect_backtest", gifts, campaign_donations=donations).collect())
        == expected
    )
