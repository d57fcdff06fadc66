"""Test the donor summary against a pure-Python reference, using generated gifts and varying hot-key thresholds."""

import collections
import re
from decimal import Decimal
from pathlib import Path

from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

import giftatlas
from giftatlas.plans.report import cycle_summary
from giftatlas.tuning import HOT_KEY_ROWS, SMALL_TABLE_BYTES, overridden
from tests.helpers import assert_same_rows, gift, get_physical_plan, write_tables

# C1 is registered twice, C3 has no name, and C4 is not registered.
COMMITTEE_NAMES = [("C1", "BETA"), ("C1", "alpha"), ("C2", "BETA 2"), ("C3", None)]

GIFTS_STRATEGY = st.tuples(
    st.sampled_from([2018, 2020]),
    st.sampled_from(["DOE", "DOE", "Doe", "ROE", "POE"]),
    st.sampled_from(["C1", "C2", "C3", "C4"]),
    st.none() | st.just(Decimal(100)) | st.decimals(-1000, 10**8, places=2),
    st.sampled_from(["A", "A", "A B", "A,", "", None]),
)


def compute_expected_summaries(gifts):
    groups = collections.defaultdict(list)
    for cycle, surname, cmte_id, amount, employer in gifts:
        for name in (
            name for registered_id, name in COMMITTEE_NAMES if registered_id == cmte_id
        ):
            groups[cycle, f"01001+jo+{surname.lower()}"].append(
                (amount, name, employer)
            )

    for (cycle, person_key), rows in groups.items():
        amounts = [amount for amount, _, _ in rows if amount is not None]
        top_gifts = sorted(
            (-amount, name is None, name)
            for amount, name, _ in rows
            if amount is not None
        )[:5]
        labels = [
            f"${(-negated_amount).normalize():f} {name}"
            for negated_amount, _, name in top_gifts
            if name is not None
        ]
        employment_labels = [
            f" COOK/{employer}" for _, _, employer in rows if employer is not None
        ]
        employment_labels = sorted(
            set(employment_labels) if cycle == 2020 else employment_labels
        )
        aggregates = (
            (sum(amounts), max(amounts), len(amounts)) if amounts else (None, None, 0)
        )
        yield cycle, person_key, *aggregates, ",".join(labels) or None, ",".join(
            employment_labels
        ) or None


@examples(max_examples=8, deadline=None, derandomize=True)
@given(
    gifts=st.lists(GIFTS_STRATEGY, min_size=25, max_size=60),
    hot_rows=st.sampled_from([1, 12, 1000]),
)
def test_summary_matches_reference_implementation(
    spark, tmp_path_factory, gifts, hot_rows
):
    tables = {
        f"committees_{cycle}": [
            {"cmte_id": i, "cmte_nm": n} for i, n in COMMITTEE_NAMES
        ]
        for cycle in (2018, 2020)
    }
    for sub_id, (cycle, surname, cmte_id, amount, employer) in enumerate(gifts):
        row = gift(
            sub_id,
            f"{surname}, JO",
            amount,
            cmte_id=cmte_id,
            occupation="COOK",
            employer=employer,
        )
        tables.setdefault(f"contributions_{cycle}", []).append(row)
    input_dir = write_tables(tmp_path_factory.mktemp("gifts"), **tables).path

    with overridden(spark, {SMALL_TABLE_BYTES.name: 0, HOT_KEY_ROWS.name: hot_rows}):
        assert_same_rows(
            cycle_summary(spark, input_dir), list(compute_expected_summaries(gifts))
        )


def test_donor_ranking_and_aggregation_share_one_shuffle(spark, small):
    plan = get_physical_plan(cycle_summary(spark, small.path))
    assert plan.count("Exchange hashpartitioning") == plan.count("Window [") == 1


def test_library_imports_only_public_pyspark_modules():
    source_code = "\n".join(
        path.read_text() for path in Path(giftatlas.__file__).parent.rglob("*.py")
    )
    imported_modules = set(
        re.findall(r"^\s*(?:from|import) (pyspark\S*)", source_code, re.MULTILINE)
    )
    public_module_pattern = (
        r"pyspark(\.errors|\.ml\.[a-z]+|\.sql(\.types|\.streaming)?)?"
    )
    assert imported_modules and not [
        name
        for name in imported_modules
        if not re.fullmatch(public_module_pattern, name)
    ]
