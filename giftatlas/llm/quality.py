"""Quality filtering on text statistics: two fixed rules, then a decision list learned from labelled documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from giftatlas.llm.batches import map_text_batches, to_struct_array
from giftatlas.llm.decision_lists import DecisionList, learn_decision_list
from giftatlas.llm.rows import pack_columns, unpack_columns
from giftatlas.llm.words import Words, first_occurrence_mask, factorize_rows

REPEAT_WINDOW = 3
SYMBOL_PATTERN = "[#*$%&|<>]"
STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters of {SYMBOL_PATTERN}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in any three-word window that occurs more than once",
    "n_lines": "lines with a word",
    "n_upper_words": "words whose letters are all capitals",
    "n_letter_words": "words with a letter",
}


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_ids = factorize_rows(
        words.owner[starts], words.window_columns(starts, REPEAT_WINDOW)
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(words.owner[is_repeated], minlength=len(words.counts))


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    doc_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = factorize_rows(
        doc_indices,
        [lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()],
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.vocabulary)),
        n_symbols=words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        n_dup_lines=np.bincount(
            doc_indices[~first_occurrence_mask(line_ids)], minlength=len(texts)
        ),
        n_repeat_words=_count_repeated_words(words),
        n_lines=np.bincount(doc_indices, minlength=len(texts)),
        n_upper_words=words.total(pc.utf8_is_upper(words.vocabulary)),
        n_letter_words=words.total(pc.match_substring_regex(words.vocabulary, r"\pL")),
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the exact ``STATISTICS`` for the full text. All fields are 0 for null text."""
    return map_text_batches(
        _compute_batch_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
        text,
    )


def build_rule_features(statistics: Column) -> dict[str, Column]:
    """Build the features for the learned rules. All are ratios, so the rules are independent of text length."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / greatest(statistics[denominator], lit(1))

    return {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "upper_word_share": ratio("n_upper_words", "n_words"),
        "letter_word_share": ratio("n_letter_words", "n_words"),
    }


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DecisionList:
    """Fit rules that detect documents labelled 0, using a hash-based sample of at most ``max_examples`` labels.

    Null ids and labels are ignored. If an id has several labels, the highest is used. With no labels, the decision
    list is empty.
    """
    labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    ).dropna()
    candidates_df = labels.withColumn(
        "draw", shiftrightunsigned(xxhash64("id"), 11) / 2**53
    )
    candidates_df = candidates_df.where(col("draw") * labels.count() < 2 * max_examples)
    sample_df = (
        candidates_df.groupBy("id", "draw")
        .agg((F.max("label") == 0).alias("junk"))
        .orderBy("draw")
        .limit(max_examples)
    )

    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    features = build_rule_features(text_statistics("text"))
    features_df = (
        texts.join(broadcast(sample_df), "id")
        .withColumns(features)
        .select("draw", "junk", *features)
    )
    examples = (
        features_df.distinct()
        .orderBy(*features_df.columns)
        .limit(max_examples)
        .toArrow()
        .to_pandas()
    )
    return learn_decision_list(
        examples[list(features)], examples["junk"].to_numpy(bool)
    )


def evaluate_quality(
    documents: DataFrame,
    rules: DecisionList,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``STATISTICS`` columns, ``base_failed``, the matching learned ``rule`` (if any), and ``kept``.

    ``kept`` is true if the text passes the base rules and matches no learned rule. A text fails the base rules if it
    has fewer than ``min_words`` words (null or empty text has none), or if more than ``max_repeat_percent`` of its
    words are in repeated n-grams. Rows are evaluated independently on their full text. Empty input produces empty
    output.
    """
    statistics = text_statistics(text_column)
    n_words = statistics["n_words"]
    rule = rules.fired(build_rule_features(statistics))
    base_failed = (n_words < min_words) | (
        100 * statistics["n_repeat_words"] > max_repeat_percent * n_words
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }
    return documents.withColumns(
        {name: statistics[name] for name in STATISTICS} | result_cols
    )


def drop_low_quality(
    documents: DataFrame,
    rules: DecisionList,
    *,
    text_column: str = "text",
    **thresholds: int,
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with their original columns unchanged."""
    evaluated_df = evaluate_quality(
        pack_columns(documents, text=col(text_column)), rules, **thresholds
    )
    return unpack_columns(evaluated_df.where("kept"), {})
