"""Evaluate the models on held-out rows."""

import collections
import functools

import numpy as np
import pytest

from giftatlas.plans import models
from giftatlas.plans.models import recommendations
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import (
    compute_roc_auc,
    assert_same_rows,
    gift,
    collect_rows,
    write_tables,
)

RETURNING_DONORS_SQL = """
    SELECT person_key, max(amount) FILTER (cycle = 2018) AS earlier, max(amount) FILTER (cycle = 2020) AS later
    FROM gift_rows WHERE amount > 0 AND person_key NOTNULL GROUP BY 1 HAVING earlier NOTNULL"""

# Per model: the number of leading non-prediction columns, their reference SQL, and a predicate for valid predictions.
MODEL_EXPECTATIONS = {
    "repeat_donor_model": (
        2,
        f"SELECT person_key, later NOTNULL FROM ({RETURNING_DONORS_SQL})",
        "probability BETWEEN 0 AND 1",
    ),
    "ask_amount_model": (
        3,
        RETURNING_DONORS_SQL,
        "predicted > 0 AND predicted < double('inf')",
    ),
    "campaign_propensity_model": (
        2,
        """SELECT DISTINCT person_key,
            EXISTS (FROM keyed_donations d WHERE d.person_key = g.person_key AND d.amount > 0)
        FROM gift_rows g WHERE amount > 0 AND person_key NOTNULL""",
        "score BETWEEN 0 AND 1",
    ),
    "voter_match_model": (
        4,
        "FROM match_reviews",
        "probability BETWEEN 0 AND 1 AND is_match = (probability >= 0.5)",
    ),
    "donor_segments": (
        4,
        """SELECT person_key, count(*), sum(amount), count(DISTINCT recipient_id)
        FROM support_rows WHERE cycle = 2020 GROUP BY 1""",
        "segment BETWEEN 0 AND 5",
    ),
}


@pytest.mark.parametrize("model", MODEL_EXPECTATIONS)
def test_every_edge_case_row_gets_valid_prediction(spark, awkward, as_if_large, model):
    num_columns, expected_sql, is_valid = MODEL_EXPECTATIONS[model]
    result = getattr(models, model)(spark, awkward.path)
    assert_same_rows(
        result.where(is_valid).select(*result.columns[:num_columns]),
        awkward.sql(expected_sql),
    )


def held_out(result):
    rows = result.toArrow().to_pandas()
    assert rows.held_out.mean() == pytest.approx(0.2, abs=0.02)
    return rows[rows.held_out]


def test_repeat_donor_model_meets_auc_and_calibration_thresholds(spark, medium):
    rows = held_out(models.repeat_donor_model(spark, medium.path))
    assert compute_roc_auc(rows.probability, rows.gave_again) >= 0.72
    assert rows.probability.mean() == pytest.approx(rows.gave_again.mean(), abs=0.03)


def test_ask_amount_model_beats_previous_largest_gift_baseline(spark, medium):
    rows = held_out(models.ask_amount_model(spark, medium.path)).dropna()
    logs = np.log(rows[["predicted", "largest_2018", "largest_2020"]].astype(float))
    assert ((logs.predicted - logs.largest_2020) ** 2).mean() < (
        (logs.largest_2018 - logs.largest_2020) ** 2
    ).mean()


def test_campaign_propensity_model_meets_auc_threshold(spark, medium):
    rows = held_out(models.campaign_propensity_model(spark, medium.path))
    assert compute_roc_auc(rows.score, rows.supporter) >= 0.75


def test_voter_match_model_agrees_with_manual_reviews(spark, medium):
    result = models.voter_match_model(spark, medium.path)
    rows = held_out(result).dropna()
    assert (rows.is_match == rows.same_person).mean() >= 0.91
    pairs = result.select("sub_id", "sboeid", "held_out").distinct()
    assert pairs.count() == pairs.drop("held_out").distinct().count()


def test_donor_segments_have_low_within_cluster_variance(spark, medium):
    rows = models.donor_segments(spark, medium.path).toArrow().to_pandas()
    features = np.log(
        np.column_stack(
            [rows.gifts, rows.total.astype(float) / rows.gifts, rows.recipients]
        )
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[rows.segment == segment].mean(0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert distances[rows.index, rows.segment].sum() <= 0.3 * (features**2).sum()
    assert (distances.argmin(1) == rows.segment).mean() >= 0.95


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [
        ("repeat_donor_model", "contributions_2020"),
        ("ask_amount_model", "contributions_2020"),
        ("campaign_propensity_model", "campaign_donations"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward, tmp_path, model, outcomes
):
    run_model = functools.partial(getattr(models, model), spark)
    before = run_model(awkward.path)
    rows = generate_edge_case_rows()
    for row_id, (key,) in enumerate(
        collect_rows(before.where("held_out").select("person_key")), 10_000
    ):
        if key.count("+") == 2:
            zip_code, first, last = key.split("+")
            donation = {
                "donor_zip": zip_code,
                "donor_first_name": first,
                "donor_last_name": last,
                "amount": 9,
            }
            rows[outcomes].append(
                gift(row_id, f"{last}, {first}", 9e7, zip_code, receipt_id=row_id)
                | donation
            )
    after = run_model(write_tables(tmp_path, **rows).path)

    prediction_col = before.columns[-1]
    assert sorted(collect_rows(after.drop(prediction_col))) != sorted(
        collect_rows(before.drop(prediction_col))
    )
    assert_same_rows(
        after.select("person_key", prediction_col),
        before.select("person_key", prediction_col),
    )


def check_recommendations(spark, tables):
    """Validate each donor's recommendations and return the hit counts of the model and a popularity baseline."""
    baskets = {2018: collections.defaultdict(set), 2020: collections.defaultdict(set)}
    for cycle, key, recipient in tables.sql(
        "SELECT cycle, person_key, recipient_id FROM support_rows"
    ):
        baskets[cycle][key].add(recipient)
    donor_counts = collections.Counter(
        recipient for basket in baskets[2018].values() for recipient in basket
    )
    by_popularity = sorted(
        donor_counts, key=lambda recipient: (-donor_counts[recipient], recipient)
    )

    recommended = collections.defaultdict(list)
    for key, rank, recipient, hit in sorted(
        collect_rows(models.committee_recommendations(spark, tables.path))
    ):
        recommended[key].append(recipient)
        assert (rank, hit) == (len(recommended[key]), recipient in baskets[2020][key])
        assert (
            recipient in donor_counts
            and key in baskets[2018]
            and recipient not in baskets[2018][key]
        )

    hits = baseline_hits = 0
    for key, basket in baskets[2018].items():
        baseline = [
            recipient
            for recipient in by_popularity[: 5 + len(basket)]
            if recipient not in basket
        ][:5]
        assert len(set(recommended[key])) == len(recommended[key]) == len(baseline)
        hits += len(baskets[2020][key].intersection(recommended[key]))
        baseline_hits += len(baskets[2020][key].intersection(baseline))
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, medium):
    hits, baseline_hits = check_recommendations(spark, medium)
    assert hits >= 1.1 * baseline_hits


def test_early_termination_matches_exhaustive_scoring(spark, small, monkeypatch):
    monkeypatch.setattr(recommendations, "FIRST_DEPTH", 3)
    expected = small.sql(
        f"""WITH links AS (SELECT DISTINCT person_key, recipient_id FROM support_rows WHERE cycle = 2018),
        chart AS (
            SELECT recipient_id, count(*) AS donors, row_number() OVER (ORDER BY donors DESC, recipient_id) AS position
            FROM links GROUP BY recipient_id
        ), model AS (
            SELECT a.recipient_id, b.recipient_id AS other_id, count(*) - {recommendations.DISCOUNT_FACTOR}::DOUBLE AS shared
            FROM links a JOIN links b USING (person_key) GROUP BY ALL
        ), votes AS (
            SELECT person_key, other_id AS recipient_id, shared / (donors + {recommendations.SHRINKAGE}) AS vote
            FROM links JOIN model USING (recipient_id) JOIN chart USING (recipient_id)
            UNION ALL
            SELECT person_key, recipient_id, donors / (SELECT count(DISTINCT person_key) FROM links)
            FROM (SELECT person_key, count(*) AS own FROM links GROUP BY 1) JOIN chart ON position <= own + 5
        )
        SELECT person_key,
            row_number() OVER (PARTITION BY person_key ORDER BY round(sum(vote), 12) DESC, recipient_id) AS place,
            recipient_id
        FROM votes ANTI JOIN links USING (person_key, recipient_id)
        GROUP BY person_key, recipient_id QUALIFY place <= 5"""
    )
    assert_same_rows(
        models.committee_recommendations(spark, small.path).drop("hit"), expected
    )


def test_recommendation_can_come_from_low_ranked_neighbour(spark, tmp_path):
    nearest = [f"C{number}" for number in range(10, 25)]
    baskets = (
        [nearest] * 5
        + [[*nearest, "C99"]]
        + [[f"C{number}"] for number in range(1, 7) for _ in range(2)]
    )
    edges = [
        (donor, committee)
        for donor, basket in enumerate(baskets)
        for committee in basket
    ]
    rows = [
        gift(n, f"D{donor}, A", cmte_id=committee)
        for n, (donor, committee) in enumerate(edges)
    ]
    result = models.committee_recommendations(
        spark, write_tables(tmp_path, contributions_2018=rows).path
    )
    assert (
        result.where("person_key = '01001+a+d0' AND place = 1").first().recipient_id
        == "C99"
    )


def test_recommendation_lists_are_full_unless_candidates_are_exhausted(
    spark, awkward, as_if_large
):
    check_recommendations(spark, awkward)


def test_match_probability_equals_training_base_rate_without_features(spark, tmp_path):
    reviews = [
        {"review_id": n, "sub_id": n, "sboeid": "V1", "same_person": n < 150}
        for n in range(200)
    ]
    rows = models.voter_match_model(
        spark, write_tables(tmp_path, match_reviews=reviews).path
    ).toPandas()
    assert list(rows.probability) == pytest.approx(
        [rows.same_person[~rows.held_out].mean()] * 200, abs=0.001
    )


def test_identical_donors_get_same_ask_amount_and_segment(spark, tmp_path):
    gifts_2018 = [gift(n, f"DONOR{n}, A") for n in range(60)]
    gifts_2020 = [gift(n, f"DONOR{n}, A", 10 * (1 + n % 2)) for n in range(60)]
    tables = write_tables(
        tmp_path, contributions_2018=gifts_2018, contributions_2020=gifts_2020
    )
    ask_amounts = models.ask_amount_model(spark, tables.path).toPandas()
    assert list(ask_amounts.predicted) == pytest.approx([14] * 60, abs=1)
    assert (
        models.donor_segments(spark, tables.path, cycle=2018)
        .select("segment")
        .distinct()
        .count()
        == 1
    )
    assert (
        models.donor_segments(spark, tables.path).select("segment").distinct().count()
        == 2
    )
