import collections
import math
import re
import statistics

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from giftatlas.llm import corpus, jobs
from giftatlas.llm.decision_lists import Condition, DecisionList, learn_decision_list
from giftatlas.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_survive,
    generate_random_text,
    with_clashing_columns,
    words_of,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = collections.Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def test_sample_statistics_match_reference(spark, small, sample_documents):
    rows = jobs.quality_verdicts(spark, small.path).collect()
    actual = {row.doc_id: [row[name] for name in BASE_COLUMNS] for row in rows}
    assert actual == sample_documents.text.map(plain_statistics).to_dict()
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in rows)


def test_edge_case_statistics_match_reference(spark):
    half_repeated = f"{generate_random_text(1, 15)} {generate_random_text(2, 30)} {generate_random_text(1, 15)}"
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a a a a",
        "a b",
        "c a b",
        "c",
        "x\u00a0y \x1f 😀<>",
        "a\n \na\n \na\r\na",
    ]
    texts += [
        generate_random_text(0, 49),
        generate_random_text(0, 50),
        generate_random_text(0, 50),
        half_repeated,
        generate_random_text(3, 200_000),
    ]
    df = with_clashing_columns(
        spark.createDataFrame([(None, text) for text in texts], DOCUMENTS_SCHEMA)
    )
    rows = evaluate_quality(
        df.withColumn("kept", lit("mine")), DecisionList()
    ).collect()
    assert [[row[name] for name in BASE_COLUMNS] for row in rows] == list(
        map(plain_statistics, texts)
    )
    assert [row.kept for row in rows] == [False] * 10 + [True] * 4
    assert_clashing_columns_survive(rows)


def test_rules_generalize_to_holdout_labels(spark, small):
    documents_df = corpus.read(spark, small.path, "documents")
    labels_df = corpus.read(spark, small.path, "labels")
    rules = learn_quality_rules(
        documents_df, labels_df.where("doc_id % 3 != 0"), max_examples=250
    )
    predictions = (
        evaluate_quality(documents_df, rules).select("doc_id", "rule").toPandas()
    )
    holdout = (
        pq.read_table(f"{small.path}/labels.parquet")
        .to_pandas()
        .query("doc_id % 3 == 0")
        .merge(predictions)
    )
    assert holdout.rule[holdout.quality == 1].isna().mean() > 0.98
    assert holdout.rule[holdout.quality == 0].notna().mean() > 0.9


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        (features.a > 0.6) & (features.b <= 0.3) | (features.c > 0.9)
    ).to_numpy()
    model = learn_decision_list(
        features[:4000], (true_labels ^ (rng.random(6000) < 0.02))[:4000]
    )
    predictions = np.any(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert (predictions == true_labels)[4000:].mean() > 0.99
    assert {
        frozenset(condition.feature for condition in rule) for rule in model.rules[:2]
    } == {frozenset("ab"), frozenset("c")}


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        [
            (Condition("x", True, 1), Condition("x", False, 2)),
            (Condition("x", True, 0),),
        ]
    )
    rows = spark.range(4).select(rules.fired({"x": col("id")})).collect()
    assert [row[0] for row in rows] == [None, "x > 0", "x > 1 AND x <= 2", "x > 0"]


def test_only_base_rules_apply_without_usable_labels(spark):
    documents_df = spark.createDataFrame(
        [(1, generate_random_text(1, 60), 7), (2, None, 8)],
        f"{DOCUMENTS_SCHEMA}, n_words int",
    )
    labels_df = spark.createDataFrame(
        [(None, 0), (1, None), (2, 0), (2, 1), (3, 0)], "doc_id long, quality int"
    )
    rules = learn_quality_rules(documents_df, labels_df)
    assert (
        rules
        == learn_quality_rules(documents_df.limit(0), labels_df.limit(0))
        == DecisionList()
    )
    assert drop_low_quality(documents_df, rules).collect() == documents_df.take(1)


def reference_sequential_covering(examples):
    """Run sequential covering with exhaustive split search on (feature dict, boolean label) pairs."""

    def filter_covered(rule, subset):
        return [
            (row, label)
            for row, label in subset
            if all(condition.holds(row) for condition in rule)
        ]

    def generate_splits(subset, margin_stddevs):
        prior = statistics.mean(label for _, label in subset)
        for name, sign in ((name, sign) for name in subset[0][0] for sign in (1, -1)):
            margin = (
                sign
                * margin_stddevs
                * statistics.pstdev(row[name] for row, label in subset if not label)
            )
            shifted = [
                (row[name] + margin * (not label), label) for row, label in subset
            ]
            values = sorted({value for value, _ in shifted}, reverse=sign > 0)
            for last_included, first_excluded in zip(values, values[1:]):
                covered_labels = [
                    label
                    for value, label in shifted
                    if sign * value >= sign * last_included
                ]
                if (
                    any(covered_labels)
                    and (
                        gain := sum(covered_labels)
                        * math.log2(statistics.fmean(covered_labels) / prior)
                    )
                    > 1e-9
                ):
                    gap = abs(last_included - first_excluded) / np.std(
                        [value for value, _ in shifted]
                    )
                    yield (round(gain, 9), gap), Condition(
                        name, sign > 0, (last_included + first_excluded) / 2
                    )

    def learn_next_rule(subset):
        label_counts = collections.Counter()
        prune_set = []
        grow_set = []
        for example in subset:
            label_counts[example[1]] += 1
            (grow_set if label_counts[example[1]] % 3 else prune_set).append(example)
        for margin_stddevs in (2.0, 0.0):
            rule = []
            while len({label for _, label in filter_covered(rule, grow_set)}) == 2:
                if not (
                    splits := list(
                        generate_splits(filter_covered(rule, grow_set), margin_stddevs)
                    )
                ):
                    break
                rule.append(max(splits)[1])
            prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
            rule = max(
                prefixes,
                key=lambda prefix: sum(
                    2 * label - 1 for _, label in filter_covered(prefix, prune_set)
                ),
                default=[],
            )
            covered_labels = [label for _, label in filter_covered(rule, subset)]
            if rule and sum(covered_labels) >= max(3, 0.8 * len(covered_labels)):
                return rule

    while rule := learn_next_rule(examples):
        yield {condition[:2]: pytest.approx(condition.threshold) for condition in rule}
        examples = [
            example for example in examples if not filter_covered(rule, [example])
        ]


@pytest.mark.parametrize("seed", range(4))
def test_learner_matches_exhaustive_split_search(seed):
    rng = np.random.default_rng(seed)
    features = pd.DataFrame(rng.random((200, 3)), columns=list("abc"))
    labels = (
        (features.a > 0.5) & (features.b <= 0.4) | (features.c > 0.85)
    ).to_numpy() ^ (rng.random(200) < 0.03)
    learned_rules = [
        {condition[:2]: condition.threshold for condition in rule}
        for rule in learn_decision_list(features, labels).rules
    ]
    assert learned_rules and learned_rules == list(
        reference_sequential_covering(
            list(zip(features.to_dict("records"), labels.tolist()))
        )
    )


def test_split_ties_are_broken_by_widest_gap():
    labels = np.arange(30) % 2 == 0
    features = pd.DataFrame(
        {
            name: np.arange(30) + gap * labels
            for name, gap in [("a", 60), ("b", 900), ("c", 90)]
        }
    )
    assert [
        [condition.feature for condition in rule]
        for rule in learn_decision_list(features, labels).rules
    ] == [["b"]]
