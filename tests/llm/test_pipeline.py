import collections

import corpus_pipeline
from giftatlas.llm.tokens import Tokenizer
from giftatlas.sources.workspace import materialize
from tests.helpers import written_plans
from tests.llm.texts import (
    assert_clashing_columns_survive,
    generate_random_text,
    make_template_lines_and_copies,
    make_unrelated_lines_and_copies,
    with_clashing_columns,
    words_of,
)

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, directory, texts, labels):
    rows = [(doc_id, text, None, None, text and len(text)) for doc_id, text in texts]
    documents_df = with_clashing_columns(
        spark.createDataFrame(rows, CORPUS_SCHEMA)
    ).selectExpr("*", "7 AS kept", "7 AS shard")
    documents_df.write.parquet(f"{directory}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return spark.read.parquet(f"{directory}/documents.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    footer = generate_random_text(-1, 12)
    clean_texts = {
        doc_id: generate_random_text(doc_id + 100, 120) for doc_id in range(12)
    }
    # Synthetic low-quality texts, plus a duplicate that line deduplication misses because its line breaks differ.
    low_quality_texts = {
        doc_id: generate_random_text(doc_id + 100, 80).replace(" ", "### ")
        for doc_id in range(20, 28)
    }
    rewrapped_text = "\n".join(clean_texts[3].split(" ", 60))
    texts = [(doc_id, f"{text}\n{footer}") for doc_id, text in clean_texts.items()]
    texts += [
        *low_quality_texts.items(),
        (30, None),
        (31, "short"),
        (32, clean_texts[2]),
        (33, rewrapped_text),
        texts[5],
    ]
    texts += [(34, f"{clean_texts[4]}\nall that is left of this one")]
    documents_df = write_corpus(
        spark,
        tmp_path,
        texts,
        [
            (doc_id, int(doc_id in clean_texts))
            for doc_id in [*clean_texts, *low_quality_texts][:-2]
        ],
    )

    input_dtypes = documents_df.dtypes
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize(stage(spark, documents_df, str(tmp_path)), name)
        ids_by_stage.append(sorted(row.doc_id for row in documents_df.collect()))

    assert ids_by_stage[:3] == [
        sorted([*clean_texts, 5, 32, 33, 34]),
        sorted([*clean_texts, 5, 33]),
        list(clean_texts),
    ]
    assert (
        set(ids_by_stage[3]) == set(clean_texts)
        and sorted(collections.Counter(ids_by_stage[3]).values()) == [1] * 6 + [2] * 6
    )
    assert ids_by_stage[4] == ids_by_stage[3]
    rows = documents_df.withColumn(
        "text", Tokenizer.from_file().decode("ids")
    ).collect()
    assert {row.doc_id: row.text for row in rows} == clean_texts | {
        0: f"{clean_texts[0]}\n{footer}"
    }
    assert all(
        row.n_chars == len(row.text) and row.kept == row.shard == 7 for row in rows
    )
    assert_clashing_columns_survive(rows)


def test_drops_document_of_near_duplicate_lines_despite_hot_buckets(spark, tmp_path):
    originals, duplicates = make_template_lines_and_copies(600, 100)
    documents_df = write_corpus(spark, tmp_path, [(1, originals), (2, duplicates)], [])
    deduplicated_df = corpus_pipeline.remove_repeated_lines(
        spark, documents_df, str(tmp_path)
    )
    assert [(row.doc_id, row.text) for row in deduplicated_df.collect()] == [
        (1, originals)
    ]


def test_deduplicates_without_pivots_when_lines_share_only_a_common_word(
    spark, tmp_path
):
    originals, duplicates = make_unrelated_lines_and_copies(1500, 20)
    documents_df = write_corpus(
        spark, tmp_path, [(1, f"{originals}\n{duplicates}")], []
    )
    with written_plans() as plans:
        deduplicated_df = corpus_pipeline.remove_repeated_lines(
            spark, documents_df, str(tmp_path)
        )
    assert [(row.doc_id, row.text) for row in deduplicated_df.collect()] == [
        (1, originals)
    ]
    assert plans and not any("is_pivot" in plan for plan in plans)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "ids" in result_df.columns


def test_very_long_text_passes_through_all_stages_unchanged(spark, tmp_path):
    long_text = "\n".join(
        [
            generate_random_text(0, 60_000),
            *(generate_random_text(seed, 30) for seed in range(1, 2000)),
        ]
    )
    write_corpus(spark, tmp_path, [(1, long_text), (2, long_text), (None, None)], [])
    rows = (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", Tokenizer.from_file().decode("ids"))
        .collect()
    )
    assert rows and set(rows) == {(1, long_text)}


def test_sample_mix_has_no_short_documents_or_duplicate_lines(
    spark, small, sample_documents
):
    rows = (
        corpus_pipeline.run(spark, small.path)
        .withColumn("text", Tokenizer.from_file().decode("ids"))
        .collect()
    )
    texts = {row.doc_id: row.text for row in rows}
    assert len(texts) > 0.5 * len(sample_documents)
    assert max(collections.Counter(row.doc_id for row in rows).values()) == 2
    assert all(
        row.round_trip
        and row.n_chars == len(row.text)
        and len(words_of(row.text)) >= 50
        for row in rows
    )
    for doc_id, text in texts.items():
        assert set(text.split("\n")) <= set(sample_documents.text[doc_id].split("\n"))
    lines = [
        line
        for text in texts.values()
        for line in text.split("\n")
        if any(map(str.isalnum, line))
    ]
    assert len(lines) == len(set(lines))
