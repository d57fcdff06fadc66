"""An exact edit distance join that avoids all-pairs comparison within a block.

Based on the pigeonhole filter of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011): if a string is split into
``k + 1`` segments, any string within ``k`` edits contains one of them unchanged, near its original position.
Strings are bucketed by segment and compared within each bucket. For an oversized bucket, such as a common first
name in a large ZIP code, the shared segment is removed and the remainder is split the same way.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, levenshtein, when

from giftatlas.operators.joins import salted_join, skew_safe_join
from giftatlas.sources.readers import union_all
from giftatlas.sources.workspace import materialize, materialize_and_aggregate

MAX_BUCKET_SIZE = 200

# A 64-bit mask of the characters in a string. One edit sets at most one bit and clears at most one.
LETTER_BITMASK_SQL = "aggregate(split(text, ''), 0L, (bits, letter) -> bits | shiftleft(1L, ascii(letter))) | 1"


def _extend_blocking_key(
    df: DataFrame, splits: list[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """Move one more segment from ``rest`` into the ``bucket`` hash, emitting one row per applicable split.

    Each split holds the length difference from the target that it applies to (``surplus``), the target's segment
    index, and the shift in that segment's position caused by edits in earlier segments.
    """
    splits_sql = ", ".join(
        f"({length_diff}, {segment}, {shift})" for length_diff, segment, shift in splits
    )
    return (
        df.selectExpr(
            "*",
            "length(rest) - surplus AS span",
            f"inline(array({splits_sql})) AS (fits, segment, shift)",
        )
        .filter("fits = surplus")
        .selectExpr(
            "*",
            f"int(div(span * segment, {num_segments})) + shift AS start",
            f"int(div(span * (segment + 1), {num_segments})) + shift AS stop",
        )
        .filter("span >= 0 AND start >= 0 AND stop <= span + surplus")
        .selectExpr(
            "block",
            "text",
            "letters",
            "surplus",
            "xxhash64(bucket, span, segment, substr(rest, start + 1, stop - start)) AS bucket",
            "concat(left(rest, start), substr(rest, stop + 1)) AS rest",
        )
    )


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``block``, ``text``, ``match``, ``distance`` for all same-block pairs within ``max_distance`` edits.

    Both inputs must be distinct rows of ``block`` and ``text``; ``match`` is the right side's text. ``max_bucket_size``
    only controls when a bucket is split further and never causes missed matches.
    """
    k = max_distance
    target_splits = [(0, segment, 0) for segment in range(k + 1)]
    probe_splits = [
        (length_diff, segment, shift)
        for length_diff in range(-k, k + 1)
        for segment in range(k + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= k - segment
    ]
    initial_exprs = [
        "block",
        "text",
        f"{LETTER_BITMASK_SQL} AS letters",
        "xxhash64(block) AS bucket",
        "text AS rest",
    ]
    probes = left.selectExpr(*initial_exprs).selectExpr(
        "*", f"explode(sequence({-k}, {k})) AS surplus"
    )
    targets = right.selectExpr(*initial_exprs, "0 AS surplus")

    candidate_dfs = []
    while True:
        probes = _extend_blocking_key(probes, probe_splits, k + 1)
        targets = _extend_blocking_key(targets, target_splits, k + 1)
        # A remainder of k characters or fewer cannot be split further; its bucket size is bounded by the alphabet.
        bucket_sizes = targets.filter(length("rest") > k).groupBy("bucket").count()
        oversized, num_oversized = materialize_and_aggregate(
            bucket_sizes.filter(col("count") > max_bucket_size), "crowded", "count(*)"
        )
        joinable_targets = (
            skew_safe_join(targets, oversized, "bucket", "left_anti")
            if num_oversized
            else targets
        )
        joinable_targets = joinable_targets.selectExpr(
            "block", "bucket", "text AS match", "letters AS match_letters"
        )
        # Force a sort-merge join: Spark's size estimates miss the rows added by splitting, so a broadcast is unsafe.
        candidate_dfs.append(
            salted_join(probes, joinable_targets.hint("merge"), ["bucket", "block"])
        )
        if not num_oversized:
            break
        probes = materialize(
            skew_safe_join(probes, oversized, "bucket", "left_semi").distinct(),
            "probes",
        )
        targets = materialize(
            skew_safe_join(targets, oversized, "bucket", "left_semi"), "targets"
        )

    passes_prefilter = (
        expr(
            "greatest(bit_count(letters & ~match_letters), bit_count(match_letters & ~letters))"
        )
        <= k
    )
    distance = when(passes_prefilter, levenshtein("text", "match", k)).alias("distance")
    return (
        union_all(candidate_dfs)
        .select("block", "text", "match", distance)
        .filter("distance >= 0")
        .distinct()
    )
