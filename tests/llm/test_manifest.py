"""Merkle manifests against trees built node by node, on made-up rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from spendlens.llm import manifest

SCHEMA = "doc_id long, lang string, text string, proof string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of digests and every leaf's digests before and after its ancestors."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                beside = "".join(nodes[run.start : k]), "".join(nodes[k + 1 : run.stop])
                for leaf in below[k]:
                    proofs[leaf].append(beside)
        nodes, below = [sha(*(nodes[k] for k in run)) for run in runs], [[i for k in run for i in below[k]] for run in runs]
    return nodes[0], proofs


def made_up_rows() -> list[tuple]:
    """Groups of 1 to 75 rows, with nulls, empty texts, repeated rows and one id with two texts."""
    rows = [(i, "en", f"text {i} é", None) for i in range(73)] + [(i, "de", "same" * 3000, None) for i in range(100, 109)]
    rows += [(200, None, None, None), (201, None, "", None), (300, "fr", "alone", None), (300, "éo", "alone", None)]
    return rows + [(5, "en", "text 5 é", None), (6, "en", "other", None), (None, "de", "no id", None)]


def test_proofs_equal_those_of_trees_built_by_hand(spark):
    rows = made_up_rows()
    groups: dict = {}
    for i, lang, text, _ in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, row_digest(i, text)))
    built = {lang: tree([leaf for *_, leaf in sorted(leaves)]) for lang, leaves in groups.items()}
    order = sorted(built, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, tops = tree([built[lang][0] for lang in order])
    wanted = []
    for lang, top in zip(order, tops, strict=True):
        for (*_, leaf), proof in zip(sorted(groups[lang]), built[lang][1], strict=True):
            wanted.append((leaf, built[lang][0], root, proof + top))

    leaves = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", manifest.digest("doc_id", "text"))
    found = manifest.manifest(leaves, "lang", "doc_id")
    assert found.columns == ["doc_id", "lang", "text", "leaf", "subroot", "root", "proof"]
    got = found.withColumns({"folded": manifest.fold("leaf"), "forged": manifest.fold(F.sha2("leaf", 256)), "all": manifest.siblings()}).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got) == sorted(wanted)
    assert all(r.folded == root != r.forged and r.all == "".join(a + b for a, b in r.proof) for r in got)


def test_manifest_of_nothing_and_of_one_row(spark):
    leaves = spark.createDataFrame(made_up_rows()[:1], SCHEMA).withColumn("leaf", manifest.digest("text"))
    assert manifest.manifest(leaves.limit(0), "lang", "doc_id").count() == 0
    (only,) = manifest.manifest(leaves, "lang", "doc_id").collect()
    assert only.leaf == only.subroot == only.root and only.proof == []


def test_altered_documents_fail(spark, data_root):
    found = manifest.document_manifest(spark, f"{data_root}/odd")
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    altered = (F.crc32(F.col("doc_id").cast("string")) % 3 == 0) & (F.regexp_replace("text", "[A-Z]", "") != F.col("text"))
    wanted = docs.select("doc_id", (~F.coalesce(altered, F.lit(False))).alias("verified"))
    assert sorted(map(tuple, found.select("doc_id", "verified").collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str)
