import collections

import pytest
from pyspark.sql.functions import col, isnull

from giftatlas.llm.manifest import (
    MerkleLayout,
    Manifest,
    compute_root_from_proof,
    proof_sha256,
)
from giftatlas.tuning import overridden
from tests.helpers import written_plans
from tests.llm.merkle_tree import FIELDS, Audited, compute_expected_audit
from tests.llm.texts import assert_clashing_columns_survive, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def document(doc_id, source, text="Some text"):
    return dict(
        zip(FIELDS, (doc_id, source, "en", None if text is None else len(text), text))
    )


def create_documents_df(spark, rows):
    df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    )
    return df.selectExpr("*", "1 AS digest", "2 AS key", "3 AS parent")


def assert_matches_brute_force(spark, rows, modify_row=lambda row: row, fan_out=16):
    manifest = Manifest.build(
        create_documents_df(spark, rows), MerkleLayout(fan_out=fan_out)
    )
    audit_df = manifest.audit(create_documents_df(spark, list(map(modify_row, rows))))
    audit_df = audit_df.withColumn("proof_sha256", proof_sha256("proof"))
    actual = audit_df.select(
        *Audited._fields, compute_root_from_proof("leaf", "proof").alias("refolded")
    ).collect()
    expected = list(compute_expected_audit(rows, modify_row, fan_out))
    assert collections.Counter(row[:-1] for row in actual) == collections.Counter(
        expected
    )
    assert {row.refolded for row in actual} == {manifest.root()} == {expected[0].root}


def test_varied_tree_shapes_match_brute_force(spark):
    sizes = {None: 3, "": 1, "é": 16, "z": 17, "Z": 256, "😀": 257, "￮": 2}
    sizes |= {f"s{i}": 1 + i % 2 for i in range(10)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        document(doc_id * 37 % len(sources) - 9, source)
        for doc_id, source in enumerate(sources)
    ]

    def corrupt_row(row):
        # Simulate corruption in one of every seven texts.
        return row | {"text": "some text"} if row["doc_id"] % 7 == 0 else row

    with written_plans() as plans, overridden(
        spark, {"spark.sql.cteRecursionRowLimit": 10}
    ):
        assert_matches_brute_force(spark, rows, corrupt_row)
        assert spark.conf.get("spark.sql.cteRecursionRowLimit") == "10"
    assert sum("UnionLoop " in plan for plan in plans) == 1


@pytest.mark.parametrize(
    "sources", ["a", "aa", "ab"], ids=["one leaf", "one group", "two lone leaves"]
)
def test_minimal_trees(spark, sources):
    assert_matches_brute_force(
        spark,
        [document(*row) for row in enumerate(sources)],
        lambda row: row | {"lang": "de"},
    )


def test_edge_case_rows_with_large_table_plans(spark, as_if_large):
    texts = [None, "", "-", "1:a", "é" * 3_000_000]
    rows = [
        dict.fromkeys(FIELDS),
        *(document(doc_id, "a", text) for doc_id in (None, 1) for text in texts),
    ]
    assert_matches_brute_force(
        spark, rows + [document(2, "hot")] * 600 + [document(2, None)], fan_out=5
    )


def test_reloaded_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [document(doc_id, "a") for doc_id in range(40)]
    Manifest.build(create_documents_df(spark, rows)).nodes.write.parquet(
        str(tmp_path / "manifest")
    )
    manifest = Manifest(spark.read.parquet(str(tmp_path / "manifest")))

    updated_df = create_documents_df(
        spark, [document(0, "a", "Other text"), *rows[2:], document(99, "a")]
    )
    failed_df = (
        manifest.audit(updated_df)
        .filter(~col("verified"))
        .select("doc_id", isnull("folded_root"))
    )
    assert dict(failed_df.collect()) == {0: False, 1: True}
    unlisted_rows = manifest.unlisted(updated_df).collect()
    assert sorted((row.doc_id, row.digest) for row in unlisted_rows) == [
        (0, 1),
        (99, 1),
    ]
    assert_clashing_columns_survive(unlisted_rows)


def test_empty_table_has_no_root(spark):
    manifest = Manifest.build(create_documents_df(spark, []))
    assert (
        manifest.root() is None
        and manifest.audit(create_documents_df(spark, [document(1, "a")])).isEmpty()
    )
