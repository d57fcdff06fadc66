"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the output of the previous one, and all but the last preserve the input columns, including extra
ones. Empty input produces empty output, and texts are never truncated for length. See the operators' docstrings for
how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from giftatlas.llm import corpus
from giftatlas.llm.jobs import TIERED_MIX
from giftatlas.llm.lines import drop_repeated_lines
from giftatlas.llm.mixing import mix_sources
from giftatlas.llm.near_duplicates import drop_near_duplicates
from giftatlas.llm.quality import drop_low_quality, learn_quality_rules
from giftatlas.llm.rows import pack_columns, unpack_columns
from giftatlas.llm.tokens import Tokenizer
from giftatlas.sources.workspace import materialize, release

MIN_WORDS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those rejected by rules learned from the ``labels`` table."""
    return drop_low_quality(
        docs,
        learn_quality_rules(docs, corpus.read(spark, sf_dir, "labels")),
        min_words=MIN_WORDS,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence, and update ``n_chars``.

    Documents that lose lines and end up below ``MIN_WORDS`` are dropped, including copies that lose all or most lines.
    """
    deduped_df = drop_repeated_lines(
        pack_columns(docs, doc_id=col("doc_id"), text=col("text"))
    )
    deduped_df = deduped_df.filter(
        (col("n_removed") == 0) | col("text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")
    )
    length_cols = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack_columns(deduped_df, {"text": col("text"), **length_cols})


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights, then shuffle them into shards."""
    return mix_sources(docs, TIERED_MIX, shard_column=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and next-best segmentations.

    Overwrites any existing columns named ``ids``, ``n_tokens``, ``score``, ``alternatives`` or ``round_trip``.
    """
    return Tokenizer.from_file().encode(docs).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = corpus.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs
