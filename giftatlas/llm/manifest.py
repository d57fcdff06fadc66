"""Merkle tree manifests: a root digest for a whole dataset, and a short inclusion proof for each row.

Every row is a leaf. The leaves of a group, such as a source, are sorted by id, and each run of consecutive nodes is
hashed into its parent until only the group's subroot remains. The subroots, ordered by group, are hashed into the root
in the same way. All digests are hex-encoded SHA-256, and a parent's digest is the hash of its children's concatenated
hex digests.

Nodes are stored as rows that reference their parents. An audit traverses those references with a recursive CTE.
"""

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
)

from giftatlas.llm.rows import pack_columns, unpack_columns
from giftatlas.operators.joins import (
    SALTS_PER_TASK,
    broadcast_if_small,
    salted_join,
    skew_safe_join,
)
from giftatlas.operators.ordered import with_global_row_number
from giftatlas.sources.workspace import materialize, release
from giftatlas.tuning import SHUFFLE_PARTITIONS, overridden

DIGEST_HEX_LENGTH = 64

# Id of the tree built over the groups' subroots. The per-group trees are numbered from 1.
TOP_TREE_ID = 0

# Each step moves every leaf up one level: its running hash is combined with its siblings, which are added to its path.
# Leaves with the same parent share all higher-level siblings, so they are kept in one row that stores the path once.
PROOF_STEP_SQL = f"""
    SELECT run, below.lane, above.parent, array_repeat(above.slot, size(slots)) AS slots,
        zip_with(folded, slots, (own, at) -> sha2(overlay(above.children, own, {DIGEST_HEX_LENGTH} * at + 1), 256)) AS folded,
        array_append(path, struct(slots, unhex(above.children) AS children)) AS path,
        if(above.node.tree = {TOP_TREE_ID}, subroot, above.digest) AS subroot, above.digest AS root
"""

# Level 1 holds most of the internal nodes and is only needed in the first step, so the recursion does not rescan it.
PROOF_PATH_SQL = f"""
WITH RECURSIVE start AS (
    SELECT run, lane, run.parent, leaves.slot AS slots, leaves.presented AS folded,
        CAST(array() AS array<struct<slots: array<int>, children: binary>>) AS path,
        string(NULL) AS subroot, string(NULL) AS root
    FROM {{runs}}
), climb AS (
    {PROOF_STEP_SQL} FROM start below JOIN {{lowest}} above ON below.parent = above.node
    UNION ALL
    {PROOF_STEP_SQL} FROM climb below JOIN {{upper}} above ON below.parent = above.node AND below.lane = above.lane
)
SELECT run, folded, path, subroot, root FROM (TABLE start UNION ALL TABLE climb) WHERE parent IS NULL
"""


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf digest and a ``proof`` from ``Manifest.audit``, without needing the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def proof_sha256(proof: Column | str) -> Column:
    """Hash all sibling digests in a ``proof``, ordered from the leaf level upwards and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


@dataclass(frozen=True)
class MerkleLayout:
    """The ``fields`` hashed into each leaf, the columns that group and order the leaves, and the tree's fan-out."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "source"
    fan_out: int = 16

    def __post_init__(self):
        if self.fan_out < 2 or not self.fields:
            raise ValueError(
                f"need a fan_out of at least 2 and some fields, got {self}"
            )

    def leaf(self) -> Column:
        """Return a row's digest. Fields are encoded unambiguously as ``<bytes>:<value>``, or ``-`` if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )

    def hashed(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``digest`` and ``key``, a struct of group and id that makes joins null-safe."""
        key = struct(
            col(self.group_column).alias("group"), col(self.id_column).alias("id")
        )
        return documents.select(key.alias("key"), self.leaf().alias("digest"))


def _assign_parents(nodes: DataFrame, num_trees: int, fan_out: int) -> DataFrame:
    """Add each node's ``parent`` and its ``slot`` in that parent, and materialize the level.

    ``width`` is the number of nodes in the level. The only node in a level is a subroot, and is placed in the lowest
    level of the top tree, at the position of its own tree.
    """
    position_sql = f"""CASE WHEN width > 1 THEN node WHEN node.tree != {TOP_TREE_ID} AND {num_trees} > 1
        THEN struct({TOP_TREE_ID}L AS tree, 0 AS level, node.tree - 1 AS index) END"""
    parent_sql = f"struct(place.tree, place.level + 1 AS level, place.index div {fan_out} AS index)"
    parent_columns = {
        "parent": expr(f"if(place IS NULL, NULL, {parent_sql})"),
        "slot": expr(f"int(place.index % {fan_out})"),
        "width": expr(f"if(width > 1, width, {num_trees})"),
    }
    return materialize(
        nodes.withColumn("place", expr(position_sql))
        .withColumns(parent_columns)
        .drop("place"),
        "level",
    )


def _build_parent_level(children: DataFrame, fan_out: int) -> DataFrame:
    sorted_children = sort_array(collect_list(struct("slot", "digest")))
    parents = children.groupBy(col("parent").alias("node")).agg(
        array_join(sorted_children["digest"], "").alias("children"),
        F.min("first_leaf").alias("first_leaf"),
        F.max("last_leaf").alias("last_leaf"),
        expr(f"(max(width) + {fan_out - 1}) div {fan_out}").alias("width"),
    )
    return parents.withColumn("digest", sha2("children", 256))


def _union_levels(levels: Sequence[DataFrame]) -> DataFrame:
    return functools.reduce(
        lambda lower, upper: lower.unionByName(upper, allowMissingColumns=True), levels
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle tree. ``nodes`` is a plain table: write it to save the manifest and read it back to load it.

    A ``node`` is identified by its tree, level and index. It has a ``digest``, a ``parent``, a ``slot`` in that parent,
    and the row numbers of the ``first_leaf`` and ``last_leaf`` in its subtree. Leaves also have their row's ``key``,
    and internal nodes have the digests of their ``children``.
    """

    nodes: DataFrame
    layout: MerkleLayout = MerkleLayout()

    @classmethod
    def build(
        cls, documents: DataFrame, layout: MerkleLayout = MerkleLayout()
    ) -> "Manifest":
        """Hash the documents in a single scan and materialize their tree level by level.

        Groups are sorted in binary order, and null groups and ids sort first. Ties on id are broken by digest, and
        each duplicate row gets its own leaf. Texts are hashed in full, and a null text differs from an empty one.
        Columns outside the layout are ignored. Empty input produces no nodes.
        """
        # A materialized serial number breaks ties, so even a heavily duplicated row is sorted across many tasks.
        hashed = materialize(
            layout.hashed(documents).withColumn(
                "serial", monotonically_increasing_id()
            ),
            "leaves",
        )
        leaves = with_global_row_number(
            hashed, ["key.group", "key.id", "digest", "serial"], "number"
        )
        leaves = leaves.withColumn("group", struct("key.group"))
        release(hashed)
        groups = leaves.groupBy("group").agg(
            F.min("number").alias("start"), count("*").alias("width")
        )
        groups = with_global_row_number(groups, ["start"], "tree")
        num_trees, max_width = groups.selectExpr(
            "count(*)", "coalesce(max(width), 0)"
        ).first()

        node_expr = "struct(tree, 0 AS level, number - start AS index) AS node"
        subtree_exprs = (
            "string(NULL) AS children",
            "number AS first_leaf",
            "number AS last_leaf",
        )
        leaves = skew_safe_join(leaves, groups, "group").selectExpr(
            node_expr, "key", "digest", *subtree_exprs, "width"
        )
        levels = [_assign_parents(leaves, num_trees, layout.fan_out)]
        for width, tree_filter in (
            (max_width, f"parent.tree != {TOP_TREE_ID}"),
            (num_trees, f"parent.tree = {TOP_TREE_ID}"),
        ):
            level = _union_levels(levels)
            while width > 1:
                level = _assign_parents(
                    _build_parent_level(level.filter(tree_filter), layout.fan_out),
                    num_trees,
                    layout.fan_out,
                )
                levels = [*levels, level]
                width = math.ceil(width / layout.fan_out)
        return cls(_union_levels(levels).drop("width"), layout)

    @property
    def _leaves(self) -> DataFrame:
        return self.nodes.filter("children IS NULL")

    def root(self) -> str | None:
        """Return the root digest, or None if the dataset is empty."""
        root_row = self.nodes.filter("parent IS NULL").select("digest").first()
        return root_row and root_row.digest

    def _runs(self, documents: DataFrame) -> DataFrame:
        """Group the ``leaves`` by parent (``run``), each with its matching document's current digest (``presented``)."""
        current = materialize(self.layout.hashed(documents), "presented")
        by_digest = current.select("digest", col("digest").alias("same")).distinct()
        by_key = current.groupBy("key").agg(F.min("digest").alias("other"))
        leaves = salted_join(
            salted_join(self._leaves, by_digest, ["digest"], "left"),
            by_key,
            ["key"],
            "left",
        )
        leaf = struct(
            "slot", "key", "digest", coalesce("same", "other").alias("presented")
        )
        runs = leaves.groupBy(struct("parent").alias("run"))
        runs = materialize(
            runs.agg(
                collect_list(leaf).alias("leaves"), F.min("first_leaf").alias("number")
            ),
            "runs",
        )
        release(current)
        return runs

    def _climbed(self, runs: DataFrame) -> DataFrame:
        """Execute ``PROOF_PATH_SQL`` to get each run's proof path and recomputed roots.

        All paths converge on the root, which would skew the join onto one task. To avoid that, each range of
        consecutive leaves gets a salt (``lane``), and upper nodes are replicated once per salt in their subtree.
        """
        spark = runs.sparkSession
        (max_leaf_number,) = runs.selectExpr("coalesce(max(number), 1)").first()
        leaves_per_salt = math.ceil(
            max_leaf_number / (SALTS_PER_TASK * SHUFFLE_PARTITIONS.value(spark))
        )
        salt_expr = f"explode(sequence(first_leaf div {leaves_per_salt}, last_leaf div {leaves_per_salt})) AS lane"
        upper_nodes = self.nodes.filter(
            f"node.level > 1 OR node.tree = {TOP_TREE_ID}"
        ).drop("key")
        upper_nodes = materialize(upper_nodes.selectExpr("*", salt_expr), "branches")
        tables = {
            "runs": runs.selectExpr("*", f"number div {leaves_per_salt} AS lane"),
            "lowest": self.nodes.filter("node.level = 1"),
            "upper": broadcast_if_small(upper_nodes),
        }
        # Disabling the row limit is safe: Spark's recursion level limit still guards against infinite recursion.
        with overridden(spark, {"spark.sql.cteRecursionRowLimit": -1}):
            proof_paths = materialize(spark.sql(PROOF_PATH_SQL, **tables), "climbed")
        release(upper_nodes)
        return proof_paths

    def audit(self, documents: DataFrame) -> DataFrame:
        """Verify documents against the manifest. Return one row per leaf, with the layout's id and group columns.

        ``leaf``, ``subroot``, ``root`` and ``proof`` are the recorded values. The proof lists the ``left`` and
        ``right`` siblings at each level. ``folded_root`` is the root recomputed from the current document and the
        proof, and ``verified`` is whether it matches the recorded root.

        A leaf is matched to an unchanged copy of its row if one exists, and otherwise to the row with the same group
        and id that has the smallest digest. If there is no match, ``folded_root`` is null and ``verified`` is false.
        """
        runs = self._runs(documents)
        leaves = runs.join(self._climbed(runs), "run").select(
            "*", posexplode("leaves").alias("at", "own")
        )

        def extract_siblings(step: Column) -> Column:
            byte_offset = step["slots"][col("at")] * (DIGEST_HEX_LENGTH // 2)
            children = step["children"]
            left = substr(children, lit(1), byte_offset)
            right = substr(children, byte_offset + DIGEST_HEX_LENGTH // 2 + 1)
            return struct(
                F.lower(F.hex(left)).alias("left"), F.lower(F.hex(right)).alias("right")
            )

        root = coalesce("root", "own.digest")
        recomputed_root = col("folded")[col("at")]
        return leaves.select(
            col("own.key.id").alias(self.layout.id_column),
            col("own.key.group").alias(self.layout.group_column),
            col("own.digest").alias("leaf"),
            coalesce("subroot", "own.digest").alias("subroot"),
            root.alias("root"),
            transform("path", extract_siblings).alias("proof"),
            recomputed_root.alias("folded_root"),
            recomputed_root.eqNullSafe(root).alias("verified"),
        )

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return the documents that match no leaf: those added or modified since the manifest was built."""
        packed = pack_columns(documents, digest=self.layout.leaf())
        return unpack_columns(
            skew_safe_join(
                packed, self._leaves.select("digest").distinct(), "digest", "left_anti"
            ),
            {},
        )
