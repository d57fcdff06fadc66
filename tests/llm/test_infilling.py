import hashlib
import io
import random
import re

import pytest
import zstandard
from pyspark.sql.functions import col

from giftatlas.llm import frames, jobs
from giftatlas.llm.frames import (
    FrameCodec,
    FrameFormat,
    frames_sha256,
    decompress_frames,
)
from giftatlas.llm.infilling import FillInMiddle
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_survive,
    generate_random_text,
    with_clashing_columns,
)

UNIT_PATTERNS = {
    frames.letter_runs: "[A-Za-z]+|[^A-Za-z]",
    frames.characters: "(?s).",
    frames.lines: "[^\n]*\n|[^\n]+",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_infill(doc_id, text, unit=frames.letter_runs):
    """Return the unit count, form, prefix and middle lengths, and output for 90% FIM, 20% SPM and seed 1."""
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    units = re.findall(UNIT_PATTERNS[unit], text)
    draws = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:low])
    middle = "".join(units[low:high])
    suffix = "".join(units[high:])
    if draws[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def build_infill_examples(documents_df, framing=FrameFormat()):
    infilling = FillInMiddle(percent=90, spm_percent=20, seed=1, framing=framing)
    result_df = infilling.rearrange(
        infilling.compress(documents_df.withColumn("original", col("text")))
    )
    restored = infilling.restore("output", "form")
    return result_df.withColumns(
        {
            "text": decompress_frames("output"),
            "digest": frames_sha256("output"),
            "restored": decompress_frames(restored),
        }
    )


def assert_matches_brute_force(rows, unit=frames.letter_runs):
    for row in rows:
        actual = row.n_units, row.form, row.prefix_chars, row.middle_chars, row.text
        assert actual == brute_force_infill(row.doc_id, row.original, unit)
        assert row.restored == (row.original or "") and row.digest == sha256(row.text)


def test_sample_matches_brute_force(spark, small, sample_documents):
    rows = jobs.infilling_examples(spark, small.path).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_documents.index)
    for doc_id, *actual in rows:
        *metadata, output = brute_force_infill(
            doc_id, text := sample_documents.text[doc_id]
        )
        assert actual == [*metadata, sha256(output), sha256(text)]
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


@pytest.mark.parametrize(
    "unit, frame_bytes",
    [
        (frames.letter_runs, 1),
        (frames.letter_runs, 7),
        (frames.characters, 3),
        (frames.lines, 5),
    ],
)
def test_handles_frame_boundaries_inside_words_and_characters(spark, unit, frame_bytes):
    rng = random.Random(0)
    fragments = [*" \n\0@[`{é梦😀<>P", "word", "Longerword", "<S", "M>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    documents_df = spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA).coalesce(1)
    rows = build_infill_examples(documents_df, FrameFormat(unit, frame_bytes)).collect()
    assert len(rows) == len(texts)
    assert_matches_brute_force(rows, unit)


def test_edge_case_rows(spark):
    texts = [
        None,
        "",
        "x",
        "a <M> b",
        "<P>",
        "z" * 3_000_000,
        generate_random_text(0, 300_000),
    ]
    input_rows = [(doc_id, text) for doc_id in (None, -5, 7, 7) for text in texts]
    df = with_clashing_columns(
        spark.createDataFrame(input_rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "1 AS form", "2 AS draws")
    rows = build_infill_examples(df.coalesce(1)).collect()
    assert [(row.doc_id, row.original, row.draws) for row in rows] == [
        (*row, 2) for row in input_rows
    ]
    assert_matches_brute_force(rows)
    assert_clashing_columns_survive(rows)
    assert build_infill_examples(df.limit(0)).collect() == []


def test_rewrites_only_split_frames_and_outputs_valid_zstandard_stream(spark):
    infilling = FillInMiddle(
        percent=100, spm_percent=0, framing=FrameFormat(frame_bytes=500)
    )
    compressed_df = infilling.compress(
        spark.createDataFrame(
            [(seed, generate_random_text(seed, 2000)) for seed in range(10)],
            DOCUMENTS_SCHEMA,
        )
    )
    for row in infilling.rearrange(
        compressed_df.withColumn("stored", col("framed.frames")).coalesce(1)
    ).collect():
        assert (
            len(row.stored) > 20
            and len(set(map(bytes, row.stored)) - set(map(bytes, row.output))) <= 2
        )
        stream = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(b"".join(row.output)), read_across_frames=True
        )
        _, prefix, suffix, middle = re.split("<[PSM]>", stream.read().decode())
        assert prefix + middle + suffix == generate_random_text(row.doc_id, 2000)


def test_restore_is_independent_of_frame_boundaries(spark):
    infilling = FillInMiddle(
        sentinels={"prefix": "[pre]", "middle": "[mid]", "suffix": "[süf]"}
    )
    outputs = [
        ("[pre]ab[[süf]ef[mid]cd", "psm"),
        ("[süf][pre][mid]ab[cdef", "spm"),
        ("ab[cdef", "plain"),
    ]
    reframed = FrameFormat(frame_bytes=4).compress("text")["frames"]
    df = spark.createDataFrame(
        [*outputs, (None, "plain")], "text string, form string"
    ).coalesce(1)
    assert [
        text
        for (text,) in df.select(
            decompress_frames(infilling.restore(reframed, "form"))
        ).collect()
    ] == [
        *["ab[cdef"] * 3,
        "",
    ]


def test_rejects_output_missing_expected_sentinel():
    codec = FrameCodec()
    with pytest.raises(ValueError, match="<S>"):
        codec.find([codec.compress(b"<S><P>text")], [b"<P>", b"<S>"])


@pytest.mark.parametrize("middle", ["", "<P>", "P", "><", "##"])
def test_rejects_ambiguous_sentinels(middle):
    with pytest.raises(ValueError, match="sentinel"):
        FillInMiddle(sentinels={"prefix": "<P>", "middle": middle, "suffix": "<S>"})
