"""Merkle manifests: one hash that fixes a whole dataset, and a proof for every row that it belongs.

Every row is a leaf, and the rows of a group form a tree: up to :data:`WIDTH` neighbouring nodes
become the hash of their digests, level by level. The groups' roots form one more tree in the same way.

A node is labelled with the interval of leaf ranks below it. An ancestor's interval contains
the node's own, so a node meets its parent in a join on the parent level's bucket of
ranks and on containment. Whatever the parent's interval holds beside the node's own are its siblings.
All joins meet at most :data:`WIDTH` rows a key, whatever the size of a group.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.stored import stored

#: Nodes hashed together.
WIDTH = 8

_PROOF = "array<struct<before: string, after: string>>"


def digest(*values: Column | str) -> Column:
    """The hash of a row: lowercase hex SHA-256 over each value's size in bytes, a colon and the value; ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def fold(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's only for the original leaf."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def siblings(proof: Column | str = "proof") -> Column:
    """All sibling digests of a proof in one text, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), "")


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their rank in their tree as interval ``lo`` to ``hi``, and the tree's ``size``.

    Rows are sorted over all partitions. How many rows of a tree the earlier partitions hold
    then gives each partition's first rank, so no tree passes through one task.
    """
    keys = ["tree", "place", "digest", "tie"]
    ordered = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = stored(ordered.drop("tie").withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "sorted-leaves")
    counts = ordered.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    starts = counts.select(
        F.col("tree").alias("in"),
        F.col("part").alias("of"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    # At most a row for each partition and one more for each tree.
    starts = stored(starts, "first-ranks")
    found = ordered.join(starts, ordered["tree"].eqNullSafe(starts["in"]) & (ordered["part"] == starts["of"]))
    rank = F.col("at") + F.col("shift")
    return found.select("tree", "size", rank.alias("lo"), rank.alias("hi"), "digest", "row")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, a table for each level; those above the leaves list their children."""
    levels, span = [stored(leaves, "leaves")], 1
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while span < largest:
        below = levels[-1].filter(F.col("size") > span)
        span *= WIDTH
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))
        runs = below.groupBy("tree", "size", F.expr(f"lo div {span}L").alias("run")).agg(children.alias("children"))
        nodes = runs.select(
            "tree",
            "size",
            F.col("children")[0]["lo"].alias("lo"),
            F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
            "children",
        )
        levels.append(stored(nodes, "nodes"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of every tree's last node."""
    found = [nodes.filter(F.col("size") <= WIDTH**level).select("tree", "digest") for level, nodes in enumerate(levels)]
    roots = found[0]
    for more in found[1:]:
        roots = roots.union(more)
    return roots


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(row, top, proof)`` of all leaves, given the ``top`` and ``proof`` of each tree's root."""
    tops = tops.withColumnRenamed("tree", "of")
    above = None
    for level in range(len(levels) - 1, -1, -1):
        nodes, span = levels[level], WIDTH**level
        own = ["tree", "lo", "hi", "children" if level else "row"]
        roots = nodes.filter(F.col("size") <= span)
        found = roots.join(tops, roots["tree"].eqNullSafe(tops["of"])).select(*own, "top", "proof")
        if above is not None:
            parents = above.toDF("of", "from", "to", "family", "top", "proof")
            inner = nodes.filter(F.col("size") > span)
            bucket = lambda lo, span=span: F.expr(f"`{lo}` div {span * WIDTH}L")
            contained = (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to"))
            inner = inner.join(parents, inner["tree"].eqNullSafe(parents["of"]) & (bucket("lo") == bucket("from")) & contained)
            joined = lambda some: F.array_join(F.transform(some, lambda node: node["digest"]), "")
            beside = F.struct(
                joined(F.filter("family", lambda node: node["hi"] < F.col("lo"))).alias("before"),
                joined(F.filter("family", lambda node: node["lo"] > F.col("hi"))).alias("after"),
            )
            found = found.union(inner.select(*own, "top", F.concat(F.array(beside), "proof").alias("proof")))
        above = found
    return above.select("row", "top", "proof")


def manifest(leaves: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf") -> DataFrame:
    """``leaves`` with the ``subroot`` of their group, the ``root`` of all and their ``proof``.

    Leaves are ordered by ``order_col`` within their group and equal places by their digests, groups by name;
    nulls come first in both and form a group of their own. A proof holds, for each level up to the root, the
    joined digests before and after the node. Columns named like the three new ones are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(
        F.col(group_col).cast("string").alias("tree"),
        F.col(order_col).alias("place"),
        F.col(leaf_col).alias("digest"),
        F.struct(*kept).alias("row"),
    )
    levels = _levels(_ranked(stored(rows, "rows")))
    subroots = _roots(levels).select(
        F.lit(None).cast("string").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree", "digest").alias("row")
    )
    upper = _levels(_ranked(stored(subroots, "subroots")))
    top = _roots(upper).select("tree", F.col("digest").alias("top"), F.array().cast(_PROOF).alias("proof"))
    groups = _with_proofs(upper, top).select(
        F.col("row.tree").alias("tree"), F.struct(F.col("row.digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof"
    )
    return _with_proofs(levels, stored(groups, "groups")).select("row.*", "top.subroot", "top.root", "proof")


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents by language, and whether altered documents still pass as original.

    In a third of the documents, by a checksum of the id, the text's letters A-Z are lower-cased after the manifest was made.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select(
        "doc_id", "lang", digest(*fields, "text").alias("leaf"), F.when(altered, digest(*fields, lower)).alias("altered")
    )
    found = manifest(leaves, "lang", "doc_id").withColumn("folded_root", fold(F.coalesce("altered", "leaf")))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings(), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
