import random
import time

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col

from giftatlas.llm import jobs
from giftatlas.llm.segmenter import Segmenter
from giftatlas.llm.tokens import Tokenizer, expand_segmentations
from giftatlas.llm.vocabulary import read_model
from tests.llm.texts import (
    assert_clashing_columns_survive,
    generate_random_text,
    with_clashing_columns,
)

# A synthetic unigram vocabulary in which many segmentations have equal scores.
TOY_PIECES = {
    "▁": -2,
    "a": -2,
    "b": -3,
    "aa": -4,
    "ab": -4,
    "ba": -5,
    "aab": -6,
    "▁a": -4,
    "▁b": -3.5,
    "▁▁": -4,
}


def load_reference_tokenizer(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def build_toy_model(pieces=TOY_PIECES):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto(
        normalizer_spec={"name": "identity", "remove_extra_whitespaces": False}
    )
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for piece, score in pieces.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


def generate_random_texts(fragments, count, max_fragments):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def encode_texts(spark, tokenizer, texts, n_best=4):
    counted_df = tokenizer.count_tokens(
        spark.createDataFrame([(text,) for text in texts], "text string").coalesce(2)
    )
    encoded_df = tokenizer.encode(
        counted_df.withColumnRenamed("n_tokens", "counted"), n_best
    )
    return encoded_df.withColumn(
        "all", expand_segmentations(col("ids"), col("alternatives"))
    ).collect()


def enumerate_segmentations(text):
    if not text:
        yield ()
    for piece in TOY_PIECES:
        if text.startswith(piece):
            yield from (
                (piece, *rest) for rest in enumerate_segmentations(text[len(piece) :])
            )


def test_sample_counts_and_encodings_match_sentencepiece(
    spark, small, sample_documents
):
    expected = dict(
        zip(
            sample_documents.index,
            load_reference_tokenizer(read_model()).encode(list(sample_documents.text)),
        )
    )
    counts = dict(jobs.token_counts(spark, small.path).collect())
    assert counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    rows = jobs.piece_encodings(spark, small.path).collect()
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_edge_case_texts_match_sentencepiece_and_all_alternatives_round_trip(spark):
    texts = generate_random_texts(
        [*"  \n\r\0a1-é😀梦𐍈", "    ", "the", "in", "<s>"], 1500, 30
    )
    texts += [" " * length for length in range(1, 70)] + [
        "a" * 20_001,
        generate_random_text(0, 4000).replace(" ", ""),
    ]
    processor = load_reference_tokenizer(read_model())
    for row in encode_texts(spark, Tokenizer.from_file(), texts):
        assert (
            row.ids == processor.encode(row.text)
            and row.counted == len(row.ids)
            and row.round_trip
        )
        assert len(set(map(tuple, row.all))) == len(row.all)
        assert set(processor.decode(row.all)) == {row.text}
        actual_scores = [
            row.score,
            *(alternative.score for alternative in row.alternatives),
        ]
        assert actual_scores == [sum(processor.get_score(ids)) for ids in row.all]


def test_bpe_alternatives_are_sorted_by_departures_then_score():
    texts = pa.array(
        [
            "the quick brown fox",
            "to be",
            *(generate_random_text(seed, 1 + seed % 3) for seed in range(200)),
        ]
    )
    for row in (
        Segmenter(read_model(), follow_merges=True).encode(texts, n_best=12).to_pylist()
    ):
        sort_keys = [
            (alternative["departures"], -alternative["score"])
            for alternative in row["alternatives"]
        ]
        assert sort_keys == sorted(sort_keys) and sort_keys[0][0] >= 1


def test_long_text_without_spaces_is_split_into_short_lattices():
    rng = random.Random(0)
    segmenter = Segmenter(read_model(), follow_merges=True)
    text = "".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(100_000))
    start_time = time.process_time()
    count = segmenter.count(pa.array([text]))[0].as_py()
    assert time.process_time() - start_time < 1
    ids = segmenter.encode(pa.array([text]), n_best=4)[0]["ids"].as_py()
    assert ids == load_reference_tokenizer(read_model()).encode(text) and count == len(
        ids
    )


def test_tied_alternatives_are_sorted_by_end_of_changed_span():
    segmenter = Segmenter(build_toy_model(), follow_merges=True)
    n_rows_with_ties = 0
    for row in segmenter.encode(
        pa.array(generate_random_texts("aaab ", 400, 16)), n_best=9
    ).to_pylist():
        sort_keys = [
            (-alternative["score"], alternative["start"] + alternative["length"])
            for alternative in row["alternatives"]
        ]
        assert sort_keys == sorted(sort_keys)
        n_rows_with_ties += len({score for score, _ in sort_keys}) < len(set(sort_keys))
    assert n_rows_with_ties > 100


@pytest.mark.parametrize(
    "pieces",
    [TOY_PIECES, TOY_PIECES | {"a▁b": -5}],
    ids=["words", "pieces across words"],
)
def test_unigram_ties_and_unknown_characters_match_sentencepiece(spark, pieces):
    model = build_toy_model(pieces)
    processor = load_reference_tokenizer(model)
    for row in encode_texts(
        spark, Tokenizer(model), generate_random_texts("aaab  ?", 1000, 16)
    ):
        assert row.ids == processor.encode(row.text) and row.counted == len(row.ids)


def test_n_best_matches_exhaustive_search(spark):
    model = build_toy_model()
    processor = load_reference_tokenizer(model)
    for row in encode_texts(
        spark, Tokenizer(model), generate_random_texts("aaab ", 400, 12), n_best=9
    ):
        scores = {
            segmentation: sum(map(TOY_PIECES.get, segmentation))
            for segmentation in enumerate_segmentations(processor.normalize(row.text))
        }
        segmentations = [tuple(processor.id_to_piece(ids)) for ids in row.all]
        actual_scores = [
            row.score,
            *(alternative.score for alternative in row.alternatives),
        ]
        assert len(set(segmentations)) == len(segmentations)
        assert (
            actual_scores
            == [scores[segmentation] for segmentation in segmentations]
            == sorted(scores.values(), reverse=True)[:9]
        )


def test_bpe_vocabulary_can_be_used_as_unigram_model(spark):
    (row,) = encode_texts(
        spark, Tokenizer.from_file(follow_merges=False), ["the"], n_best=2
    )
    assert [
        load_reference_tokenizer(read_model()).id_to_piece(ids) for ids in row.all
    ] == [["▁t", "he"], ["▁the"]]


def test_decode_matches_sentencepiece_and_handles_invalid_ids(spark):
    processor = load_reference_tokenizer(read_model())
    valid_ids = [
        [],
        [1, 264, 0, 264, 2],
        [28705, 264],
        [35, 264],
        [200, 264],
        processor.encode(" é\n𐍈 "),
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*valid_ids, None, [None], [-1], [10**6]]], "ids array<int>"
    )
    decoded = [
        row[0] for row in df.select(Tokenizer.from_file().decode("ids")).collect()
    ]
    assert decoded == [
        *(processor.decode(ids) if ids else "" for ids in valid_ids),
        None,
        *[processor.decode([0])] * 3,
    ]


def test_handles_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file()
    long_text = "the long text " * 400_000
    df = spark.createDataFrame(
        [(text, 0) for text in (None, "", "a▁b", "a▁b", long_text)],
        "text string, ids int",
    )
    rows = tokenizer.encode(with_clashing_columns(df)).drop("text", "ids").collect()
    assert [(row.n_tokens, row.round_trip) for row in rows] == [(0, True)] * 2 + [
        (2, False)
    ] * 2 + [(1_200_001, True)]
    assert rows[0].alternatives == []
    assert_clashing_columns_survive(rows)
    counted_rows = (
        tokenizer.count_tokens(with_clashing_columns(df)).drop("text").collect()
    )
    assert [row.n_tokens for row in counted_rows] == [row.n_tokens for row in rows]
    assert tokenizer.count_tokens(tokenizer.encode(df.limit(0))).collect() == []
