"""The manifest against a plain Merkle tree, on rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """Root of the nodes and each one's siblings, level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for i in runs:
            for j in range(i, min(i + 3, len(nodes))):
                for one in below[j]:
                    paths[one].append(("".join(nodes[i:j]), "".join(nodes[j + 1 : i + 3])))
        nodes, below = [digest(*nodes[i : i + 3]) for i in runs], [sum(below[i : i + 3], []) for i in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1, "é": 2}, {"a": 800, "b": 243, "c": 244, None: 4, "": 1}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 5003, source, None if i % 5 else "en", i, f"text é {i}\n") for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    found = manifest.build(docs, changed=F.lit("0" * 64)).withColumn("again", manifest.folded("leaf", "path")).withColumn("proof", manifest.proof_digest("path")).collect()
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted(r for r in rows if r[1] == s) if s is not None else sorted((r for r in rows if r[1] is None), key=lambda r: r[0]) for s in sources}
    trees = {s: tree([leaf(r) for r in groups[s]]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    wanted = {
        (r[0], leaf(r), trees[s][0], root, digest(*[a + b for a, b in path + up]), root)
        for s, up in zip(sources, upper, strict=True)
        for r, path in zip(groups[s], trees[s][1], strict=True)
    }
    assert len(found) == len(rows)
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof, r["again"]) for r in found} == wanted


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string, size int, place string"
    rows = [(None, "a", None, None, None, 1, "x")] * 300 + [(1, "a", "en", 3, "one", 2, "y")] * 300
    found = manifest.build(spark.createDataFrame(rows, schema)).withColumn("again", manifest.folded("leaf", "path")).collect()
    assert len(found) == 600 and all(r["again"] == r.root for r in found)
    leaves = [leaf(rows[0][:5])] * 300 + [leaf(rows[300][:5])] * 300
    assert found[0].root == tree(leaves)[0]
    assert manifest.build(spark.createDataFrame([], schema)).collect() == []


def test_a_changed_leaf_leads_to_another_root(spark):
    docs = spark.range(500).selectExpr("id doc_id", "concat('s', id % 3) source", "'en' lang", "id n_chars", "cast(id as string) text")
    wrong = manifest.build(docs, other=F.sha2(F.lit("other"), 256)).withColumn("again", manifest.folded("other", "path"))
    assert wrong.where("again = root").count() == 0
