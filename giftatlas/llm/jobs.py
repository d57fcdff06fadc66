"""Jobs that run each operator on a full table from a data directory, using production settings."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from giftatlas.llm import corpus
from giftatlas.llm.embeddings import mark_duplicate_embeddings
from giftatlas.llm.frames import frames_sha256
from giftatlas.llm.infilling import FillInMiddle
from giftatlas.llm.language import fit_language_model
from giftatlas.llm.lines import drop_repeated_lines
from giftatlas.llm.mixing import MixConfig, Source, plan_mix
from giftatlas.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from giftatlas.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from giftatlas.llm.quality import evaluate_quality, learn_quality_rules
from giftatlas.llm.sharding import ShardingConfig, record_size
from giftatlas.llm.tokens import Tokenizer
from giftatlas.sources.readers import DataLocation
from giftatlas.sources.tables import resolve_output_path
from giftatlas.sources.workspace import materialize


def tiered_weights(sources: list[Source]) -> list[int]:
    """Return one weight per source, cycling through 5, 2, 1."""
    return list(itertools.islice(itertools.cycle((5, 2, 1)), len(sources)))


TIERED_MIX = MixConfig(tiered_weights, scale=1.5, max_epochs=2)


def document_languages(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training.

    ``lang_pred`` is the nearest language; ``accepted_lang`` is ``und`` if its centroid is too far away.
    """
    documents = corpus.read_documents(spark, data)
    documents = documents.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    predictions_df = fit_language_model(documents.filter("NOT held_out")).identify(
        documents
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "nearest_lang AS lang_pred", "score", "accepted_lang"
    )


def deduplicated_lines(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return drop_repeated_lines(
        corpus.read_documents(spark, data).select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the number of words the tiered mix samples from each document, including repeats, and their ``shards``."""
    plan = plan_mix(corpus.read_documents(spark, data), TIERED_MIX)
    return plan.selectExpr(
        "id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * size(shards) AS taken",
        "shards",
    )


def token_counts(
    spark: SparkSession, data: DataLocation, *, model_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document."""
    return (
        Tokenizer.from_file(model_file)
        .count_tokens(corpus.read_documents(spark, data))
        .select("doc_id", "n_tokens")
    )


def quality_verdicts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each document's quality statistics, whether it is kept, and the learned rule it violates, if any."""
    documents = corpus.read_documents(spark, data)
    evaluated_df = evaluate_quality(
        documents, learn_quality_rules(documents, corpus.read(spark, data, "labels"))
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select("doc_id", *stat_columns, "base_failed", "kept", "rule")


def personal_data_spans(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_personal_data(corpus.read_documents(spark, data)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )


def near_duplicate_groups(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Cluster near-duplicate documents, transitively linking those that share at least 85% of their 3-word shingles."""
    documents = corpus.read_documents(spark, data).select("doc_id", "text")
    return mark_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, threshold=0.85)
    ).drop("text")


def piece_encodings(
    spark: SparkSession, data: DataLocation, *, model_file: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips to the original text."""
    documents = corpus.read_documents(spark, data).select("doc_id", "text")
    return Tokenizer.from_file(model_file).encode(documents).drop("text")


def embedding_groups(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Cluster near-duplicate embeddings, transitively linking those with a cosine similarity of at least 0.9."""
    embeddings = corpus.read(spark, data, "embeddings").select("vec_id", "embedding")
    return mark_duplicate_embeddings(embeddings).drop("embedding")


def infilling_examples(
    spark: SparkSession, data: DataLocation, *, seed: int = 1
) -> DataFrame:
    """Return each document's FIM format and split lengths, with digests of the example and the restored text."""
    infilling = FillInMiddle(percent=90, spm_percent=20, seed=seed)
    compressed_df = materialize(
        infilling.compress(corpus.read_documents(spark, data).select("doc_id", "text")),
        "frames",
    )
    return infilling.rearrange(compressed_df).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        frames_sha256("output").alias("output_sha256"),
        frames_sha256(infilling.restore("output", "form")).alias("restored_sha256"),
    )


def shuffled_shards(
    spark: SparkSession,
    data: DataLocation,
    *,
    shards: int = 24,
    output: str | None = None,
) -> DataFrame:
    """Write the documents as shuffled shards and return each written record's position, size and checksum.

    ``law`` is the balancing strategy: equal row counts per shard. Adding a shard would repartition all of them, so
    ``grown_shard`` is always null. A null text is treated as empty and has checksum 0.
    """
    written_df = ShardingConfig(shards).write(
        corpus.read(spark, data, "documents"),
        resolve_output_path(spark, output, "shards"),
    )
    return written_df.select(
        "doc_id",
        record_size("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
