import collections
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from giftatlas.llm import jobs
from giftatlas.llm.language import NUM_FEATURES, Vectors, fit_language_model
from tests.llm.texts import (
    assert_clashing_columns_survive,
    generate_random_text,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages with disjoint alphabets. The second language uses two scripts.
ALPHABETS = [("one", "abcde"), ("two", "pqrst"), ("two", "абвгд")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_random_text(seed, 80, letters), lang)
        for seed in range(30)
        for lang, letters in ALPHABETS
    ]
    edge_case_rows = [
        (None, "one"),
        ("", "two"),
        ("123", "digits"),
        (generate_random_text(0, 80, "wxyz"), None),
        *[rows[0]] * 50,
    ]
    return fit_language_model(
        spark.createDataFrame(rows + edge_case_rows, LABELLED_SCHEMA),
        centroids_per_language=2,
    )


def test_predicts_language_of_held_out_documents(spark, small, sample_documents):
    result = (
        jobs.document_languages(spark, small.path)
        .toPandas()
        .set_index("doc_id")
        .join(sample_documents)
    )
    assert len(result) == len(sample_documents)
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.index
    ]
    held_out = result[result.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
    assert (held_out.accepted_lang == held_out.lang).mean() > 0.93
    assert result.score.between(0, 1).all()


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark, model):
    texts = [generate_random_text(99, 80, letters) for _, letters in ALPHABETS] + [
        generate_random_text(99, 80, "αβγδεa")
    ]
    rows = model.identify(
        spark.createDataFrame([(text,) for text in texts], "text string")
    ).collect()
    assert [row.accepted_lang for row in rows] == ["one", "two", "two", "und"]
    assert all(row.score > 0.9 for row in rows[:3])
    assert rows[3].nearest_lang == "one"
    assert set(model.languages) == {"one", "two"}


def test_edge_case_rows(spark, model):
    digit_prefixed_text = "7 " * 600_000 + generate_random_text(1, 80, "pqrst")
    texts = [None, "", " \n", "12 + 3", digit_prefixed_text, "ABBA", "ABBA"]
    df = spark.createDataFrame(
        [(text, "wrong") for text in texts], "text string, score string"
    )
    rows = model.identify(with_clashing_columns(df)).collect()
    assert [(row.nearest_lang, row.score) for row in rows[:4]] == [("und", 0)] * 4
    assert [row.nearest_lang for row in rows[4:]] == ["two", "one", "one"]
    assert_clashing_columns_survive(rows)


def test_empty_training_set(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    model = fit_language_model(empty_df)
    assert model.identify(empty_df).isEmpty()
    assert (
        model.identify(spark.sql("SELECT 'word' AS text")).first().nearest_lang == "und"
    )


def test_vector_has_unit_norm_and_is_independent_of_batch():
    idf = np.ones(NUM_FEATURES)
    single = Vectors.of(pa.array(["Ab, ab"]), idf)
    batched = Vectors.of(pa.array(["", "xy", "Ab, ab"]), idf)
    # Expected n-grams, with _ marking a word boundary: a, b; _a, ab, b_; _ab, ab_
    assert single.lengths.tolist() == [7]
    assert np.array_equal(single.features, batched.features[-7:])
    assert np.linalg.norm(batched.weights[-7:]) == pytest.approx(1)


def reference_ngrams(text):
    """Count the character 1- to 3-grams of each space-padded word, without feature hashing."""
    words = (f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
    ngrams = (
        word[start : start + size]
        for word in words
        for size in (1, 2, 3)
        for start in range(len(word) - size + 1)
    )
    return collections.Counter(ngram for ngram in ngrams if ngram != " ")


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    alphabets = {"one": "abc", "two": "bcé", "three": "aéD"}
    rows = [
        (generate_random_text(seed, 3 + seed, letters) + ", 7!", lang)
        for lang, letters in alphabets.items()
        for seed in range(8)
    ]
    doc_frequencies = collections.Counter(
        ngram for text, _ in rows for ngram in reference_ngrams(text)
    )

    def normalize(weights):
        return collections.Counter(
            {
                ngram: weight / math.hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    def vectorize(text):
        idf = {
            ngram: 1 + math.log((1 + len(rows)) / (1 + doc_frequencies[ngram]))
            for ngram in reference_ngrams(text)
        }
        return normalize(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in reference_ngrams(text).items()
            }
        )

    vector_sums = {
        lang: sum(
            (vectorize(text) for text, label in rows if label == lang),
            collections.Counter(),
        )
        for lang in alphabets
    }
    model = fit_language_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), centroids_per_language=1
    )
    unseen_rows = [
        (generate_random_text(seed, 5, letters), None)
        for seed in range(50, 60)
        for letters in ("abc", "abcéd", "éd")
    ]
    for row in model.identify(
        spark.createDataFrame(unseen_rows, LABELLED_SCHEMA)
    ).collect():
        doc_vector = vectorize(row.text)
        cosines = {
            lang: sum(
                doc_vector[ngram] * weight
                for ngram, weight in normalize(vector_sums[lang]).items()
            )
            for lang in alphabets
        }
        assert row.nearest_lang == max(cosines, key=cosines.get)
        assert row.score == pytest.approx(max(cosines.values()), rel=1e-4)


def test_breaks_language_ties_alphabetically(spark):
    same_text_df = spark.createDataFrame(
        [("one and the same", lang) for lang in ("zz", "aa", "mm")], LABELLED_SCHEMA
    )
    assert {
        row.nearest_lang
        for row in fit_language_model(same_text_df).identify(same_text_df).collect()
    } == {"aa"}
    with pytest.raises(ValueError, match="max_centroids"):
        fit_language_model(same_text_df, max_centroids=11)
