import collections
import random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from giftatlas.operators.cooccurrence import ROWS_PER_STRIPE, count_shared_donors
from giftatlas.operators.network import open_network
from giftatlas.operators.paths import compute_hop_distances
from giftatlas.plans import networks
from giftatlas.tuning import HOT_KEY_ROWS, SMALL_TABLE_BYTES, overridden
from tests.helpers import (
    compute_roc_auc,
    assert_same_rows,
    gift,
    collect_rows,
    write_tables,
)


def build_adjacency_matrix(tables):
    """Return the donors, the recipients, and the binary donor-by-recipient adjacency matrix for 2020."""
    edges = tables.sql(
        "SELECT DISTINCT person_key, recipient_id FROM support_rows WHERE cycle = 2020"
    )
    (donors, rows), (recipients, columns) = (
        np.unique(ids, return_inverse=True) for ids in np.array(edges, object).T
    )
    matrix = np.zeros((len(donors), len(recipients)))
    matrix[rows, columns] = 1
    return donors, recipients, matrix


def check_proximity_rank(spark, tables, steps):
    donors, recipients, matrix = build_adjacency_matrix(tables)
    seeds = {key for (key,) in tables.sql("SELECT person_key FROM keyed_donations")}
    personalization = np.array([donor in seeds for donor in donors]) / len(
        seeds & set(donors)
    )
    donor_scores, recipient_scores = personalization, np.zeros(len(recipients))
    for _ in range(steps):
        donor_scores, recipient_scores = (
            0.15 * personalization + 0.85 * matrix @ (recipient_scores / matrix.sum(0)),
            0.85 * (donor_scores / matrix.sum(1)) @ matrix,
        )
    expected = [("donor", *row) for row in zip(donors, donor_scores.tolist())]
    expected += [
        ("committee", *row) for row in zip(recipients, recipient_scores.tolist())
    ]
    assert_same_rows(
        networks.campaign_proximity_rank(spark, tables.path, steps=steps), expected
    )


def test_proximity_rank_matches_numpy_personalized_pagerank(spark, small):
    check_proximity_rank(spark, small, 20)


@pytest.mark.parametrize("steps", [1, 5])
def test_proximity_rank_without_broadcasts(spark, awkward, as_if_large, steps):
    check_proximity_rank(spark, awkward, steps)


def test_party_lean_matches_numpy_label_propagation(spark, tables):
    donors, recipients, matrix = build_adjacency_matrix(tables)
    enrollments = dict(tables.sql("SELECT voter_key, enrollment FROM voter_records"))
    initial_leans = np.array(
        [{"AMB": 1, "VIO": 0}.get(enrollments.get(donor), 0.5) for donor in donors]
    )
    donor_leans = initial_leans
    is_labeled = initial_leans != 0.5
    for _ in range(10):
        recipient_leans = donor_leans @ matrix / matrix.sum(0)
        donor_leans = np.where(
            is_labeled, initial_leans, matrix @ recipient_leans / matrix.sum(1)
        )
    counts = (
        column.astype(int).tolist() for column in (matrix.sum(0), is_labeled @ matrix)
    )
    expected = list(zip(recipients, recipient_leans.tolist(), *counts))
    assert_same_rows(networks.party_lean_propagation(spark, tables.path), expected)


def test_ideal_points_separate_parties_without_labels(spark, small):
    points = networks.committee_ideal_points(spark, small.path).toPandas()
    nodes_sql = "SELECT 'donor', person_key FROM support_rows UNION SELECT 'committee', recipient_id FROM support_rows"
    assert_same_rows(list(zip(points.kind, points.node_id)), small.sql(nodes_sql))

    committees = points[points.kind == "committee"]
    assert np.average(committees.position, weights=committees.links) == pytest.approx(
        0, abs=1e-9
    )
    assert np.average(
        committees.position**2, weights=committees.links
    ) == pytest.approx(1)

    party = points.node_id.map(
        dict(small.sql("SELECT voter_key, enrollment FROM voter_records"))
    )
    is_enrolled = party.isin(["AMB", "VIO"])
    auc = compute_roc_auc(points.position[is_enrolled], party[is_enrolled] == "AMB")
    assert max(auc, 1 - auc) > 0.85


def test_ideal_points_match_leading_eigenvector(spark, small):
    _, recipients, matrix = build_adjacency_matrix(small)
    multi_recipient = matrix[matrix.sum(1) > 1]
    weights = multi_recipient.T @ (
        multi_recipient / (multi_recipient.sum(1, keepdims=True) - 1)
    )
    np.fill_diagonal(weights, 0)
    degrees = multi_recipient.sum(0)
    eigenvector = np.random.default_rng(0).normal(size=len(recipients))
    operator = (weights - np.outer(degrees, degrees) / degrees.sum()) / (
        degrees + 2 * matrix.sum(0).mean()
    )[:, None]
    for _ in range(1000):
        eigenvector = operator @ eigenvector / np.linalg.norm(eigenvector)
    result = networks.committee_ideal_points(spark, small.path, cycles=[2020])
    points = dict(collect_rows(result.select("node_id", "position")))
    assert (
        abs(
            np.corrcoef(eigenvector, [points[recipient] for recipient in recipients])[
                0, 1
            ]
        )
        > 0.999
    )


def test_community_detection_recovers_planted_clusters(spark, tmp_path):
    rng = random.Random(5)
    clusters = [
        [f"C{cluster}{member}" for member in range(8)] for cluster in range(1, 6)
    ]
    edges = [("LONE", "C0")]
    for donor in range(600):
        basket = rng.sample(rng.choice(clusters), 4) + rng.sample(
            rng.choice(clusters), donor % 2
        )
        edges += [(donor, committee) for committee in basket]
    rows = [
        gift(n, f"DONOR{donor}, A", cmte_id=committee)
        for n, (donor, committee) in enumerate(edges)
    ]
    tables = write_tables(
        tmp_path, contributions_2018=rows[:1000], contributions_2020=rows[1000:]
    )

    communities = collections.defaultdict(list)
    for row in networks.committee_communities(spark, tables.path).collect():
        communities[row.community_id, row.community_size].append(row.recipient_id)
    assert sorted(map(sorted, communities.values())) == [["C0"], *clusters]
    assert all(
        label in members and size == len(members)
        for (label, size), members in communities.items()
    )


def test_communities_contain_whole_subcommunities_and_meet_modularity_threshold(
    spark, small
):
    assignments = (
        networks.committee_communities(spark, small.path)
        .toPandas()
        .set_index("recipient_id")
    )
    assert set(assignments.groupby("circle_id").community_id.nunique()) == {1}
    assert assignments.circle_id.nunique() > assignments.community_id.nunique()

    _, recipients, matrix = build_adjacency_matrix(small)
    cooccurrence = matrix.T @ matrix - np.diag(matrix.sum(0))
    modularity_matrix = (
        cooccurrence
        - np.outer(cooccurrence.sum(0), cooccurrence.sum(0)) / cooccurrence.sum()
    )
    labels = assignments.community_id[recipients].to_numpy()
    modularity = modularity_matrix[labels[:, None] == labels].sum() / cooccurrence.sum()
    assert modularity > 0.33


def test_count_shared_donors_handles_baskets_spanning_multiple_stripes(spark):
    rng = random.Random(6)
    recipients = [f"C{number}" for number in range(3 * ROWS_PER_STRIPE)]
    sizes = [
        len(recipients),
        len(recipients),
        2 * ROWS_PER_STRIPE + 1,
        ROWS_PER_STRIPE + 1,
        ROWS_PER_STRIPE,
        2,
        1,
    ]
    edges = [
        (f"donor{n}", recipient)
        for n, size in enumerate(sizes)
        for recipient in rng.sample(recipients, size)
    ]
    donors = {
        recipient: {donor for donor, target in edges if target == recipient}
        for recipient in recipients
    }
    expected = [
        (a, b, len(donors[a] & donors[b]), len(donors[a]), len(donors[b]))
        for a in donors
        for b in donors
        if a != b
    ]
    edges_df = spark.createDataFrame(
        edges * 2, "person_key string, recipient_id string"
    )
    assert_same_rows(count_shared_donors(edges_df), expected)


@pytest.mark.parametrize("min_shared", [1, 2])
def test_count_shared_donors_handles_hot_keys(spark, as_if_large, min_shared):
    rng = random.Random(7)
    recipients = [f"C{number}" for number in range(40)]
    baskets = {
        f"donor{n}": rng.sample(recipients, size)
        for n, size in enumerate([40, 30, 12, 3, 3, 2, 1])
    }
    degrees = collections.Counter(
        recipient for basket in baskets.values() for recipient in basket
    )
    pair_counts = collections.Counter(
        (a, b) for basket in baskets.values() for a in basket for b in basket if a != b
    )
    expected = [
        (a, b, count, degrees[a], degrees[b])
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    ]
    edges = [
        (donor, recipient) for donor, basket in baskets.items() for recipient in basket
    ]
    edges_df = spark.createDataFrame(
        edges * 2, "person_key string, recipient_id string"
    )
    assert_same_rows(count_shared_donors(edges_df, min_shared), expected)


def test_high_degree_donor_is_spread_across_partitions(spark):
    edges_df = spark.range(3000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS person_key", "string(id) AS recipient_id"
    )
    settings = {
        SMALL_TABLE_BYTES.name: 0,
        HOT_KEY_ROWS.name: 100,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings), open_network(edges_df) as network:
        rows = collect_rows(
            network.links.select("person_key", "degree", spark_partition_id())
        )
    assert {(donor == "0", degree) for donor, degree, _ in rows} == {
        (True, 1000),
        (False, 1),
    }
    assert (
        max(collections.Counter(partition_id for *_, partition_id in rows).values())
        < 1.5 * 3000 / 8
    )


def test_hop_distances_on_cycle_graph_with_two_sources(spark):
    edges_df = spark.createDataFrame(
        [(n, (n + 1) % 45) for n in range(45)] + [(100, 101)], "a int, b int"
    )
    hops = dict(
        collect_rows(
            compute_hop_distances(
                spark.createDataFrame([(0,), (3,), (200,)], "node int"), edges_df
            )
        )
    )
    assert hops == {n: min(n, abs(n - 3), 45 - n) for n in range(45)} | {200: 0}
