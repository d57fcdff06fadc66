"""Tests for fuzzy matching and entity resolution."""

import collections
import itertools
import random
import re

import pytest

from giftatlas.operators.components import connected_components
from giftatlas.operators.edit_distance import edit_distance_join
from giftatlas.plans.linkage import (
    contact_duplicate_clusters,
    donor_identity_clusters,
    employer_name_resolution,
)
from tests.helpers import assert_same_rows, gift, collect_rows, write_tables


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_connected_components(memberships):
    """Map each node to the set of nodes in its component, where nodes that share a value are connected."""
    component_by_node, first_node_by_value = {}, {}
    for node, value in memberships:
        merged = component_by_node.get(node, {node}) | component_by_node.get(
            first_node_by_value.setdefault(value, node), set()
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.mark.parametrize("max_bucket", [4, 1000])
def test_edit_distance_join_matches_brute_force(spark, max_bucket):
    rng = random.Random(3)
    left, right = (
        {
            (rng.choice("xxxy"), "".join(rng.choices("abé𝒜", k=rng.randrange(9))))
            for _ in range(250)
        }
        for _ in range(2)
    )
    expected = [
        (left_block, left_text, right_text, distance)
        for (left_block, left_text), (right_block, right_text) in itertools.product(
            left, right
        )
        if left_block == right_block
        and (distance := edit_distance(left_text, right_text)) <= 2
    ]
    input_dfs = (
        spark.createDataFrame(list(side), "block string, text string")
        for side in (left, right)
    )
    assert_same_rows(edit_distance_join(*input_dfs, 2, max_bucket), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(300)] + [
        (1000, n) for n in range(700, 1300) if n != 1000
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    actual = collections.defaultdict(set)
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        actual[component].add(node)

    expected = find_connected_components(
        (node, edge) for edge in edges for node in edge
    )
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_donor_identity_clusters_match_reference(spark, tables):
    totals = dict(
        tables.sql(
            "SELECT person_key, sum(coalesce(amount, 0)) FROM gift_rows WHERE person_key NOTNULL GROUP BY 1"
        )
    )
    donor_firms = tables.sql(
        "SELECT DISTINCT person_key, firm FROM gift_rows WHERE person_key NOTNULL AND firm NOTNULL"
    )
    cluster_by_key = find_connected_components(
        [(key, (key.partition("+")[2], firm)) for key, firm in donor_firms]
        + tables.sql(
            "SELECT person_key, sboeid FROM keyed_voters WHERE person_key NOTNULL"
        )
    )
    expected = []
    for key in totals:
        members = cluster_by_key.get(key, {key}) & totals.keys()
        expected.append(
            (key, min(members), len(members), sum(totals[member] for member in members))
        )
    assert_same_rows(donor_identity_clusters(spark, tables.path), expected)


def test_contact_duplicate_clusters_match_reference(spark, tables):
    contacts = tables.sql(
        "SELECT vanid, person_key, preferredemail, preferredphone, firstname FROM keyed_contacts"
    )
    memberships = []
    for vanid, *fields in contacts:
        person_key, email, phone, first_name = (field or "" for field in fields)
        phone_digits = re.sub("[^0-9]", "", phone)
        first_name = first_name.strip(" ").lower()
        match_keys = {
            ("id", vanid): True,
            ("key", person_key): person_key,
            ("email", email.strip(" ").lower()): "@" in email,
            ("phone", phone_digits, first_name): len(phone_digits) == 10 and first_name,
        }
        memberships += [
            (vanid, match_key) for match_key, is_valid in match_keys.items() if is_valid
        ]
    expected = [
        (vanid, min(cluster), len(cluster))
        for vanid, cluster in find_connected_components(memberships).items()
    ]
    assert_same_rows(contact_duplicate_clusters(spark, tables.path), expected)


def test_employer_spellings_merge_but_different_employers_do_not(spark, tmp_path):
    # Synthetic employer names and typos, each mapped to (row count, expected resolved name).
    spellings = {
        "NORTHWIND FOODS": (20, "NORTHWIND FOODS"),
        "Northwind Foods ": (3, "NORTHWIND FOODS"),
        "NORTHWIND FOODS, INC.": (2, "NORTHWIND FOODS"),
        "NORTHWINDF OODS": (1, "NORTHWIND FOODS"),
        "NORTHWNID FOODS": (2, "NORTHWIND FOODS"),
        "NORTHWNID FODS LLC": (1, "NORTHWIND FOODS"),
        "NORTHWIND WOODS": (15, "NORTHWIND WOODS"),
        "NORTHWIND BANK": (1, "NORTHWIND BANK"),
        "UNION LOCAL 12": (9, "UNION LOCAL 12"),
        "UNION LOCAL 13": (1, "UNION LOCAL 13"),
        "QRS": (9, "QRS"),
        "QRT": (1, "QRT"),
    }
    employers = [
        name for name, (row_count, _) in spellings.items() for _ in range(row_count)
    ] + ["Retired", "", None]
    tables = write_tables(
        tmp_path,
        contributions_2020=[gift(n, employer=name) for n, name in enumerate(employers)],
    )
    actual = {
        row.employer: row
        for row in employer_name_resolution(spark, tables.path).collect()
    }

    assert {
        name: (row.row_count, row.resolved_name) for name, row in actual.items()
    } == spellings
    assert tuple(actual["NORTHWINDF OODS"])[3:] == (10, 6, 29, 290)
