"""The Merkle manifest against a plain level-by-level tree. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root and, for every leaf, the siblings on its way up."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for i in pair:
                for leaf in under[i]:
                    proofs[leaf] += "".join(nodes[j] for j in pair if j != i)
        nodes = [H(*[nodes[i] for i in pair]) for pair in pairs]
        under = [[leaf for i in pair for leaf in under[i]] for pair in pairs]
    return nodes[0], proofs


def test_positions_and_proofs_in_one_log():
    for n in range(1, 40):
        leaves = [H(str(i)) for i in range(n)]
        levels = manifest.levels_above(n)
        log = manifest.build_log(leaves, levels)
        root, proofs = plain_tree(leaves)
        assert log[-64:] == root and [manifest.siblings(log, i, n, levels) for i in range(n)] == proofs
        assert all(manifest.fold(leaf, proofs[i], [(i, n)]) == root for i, leaf in enumerate(leaves))


@pytest.mark.parametrize("block_levels", [2, 12])
def test_proofs_of_grouped_rows(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    rows = [(i, lang, "x" * i if i % 5 else None) for lang, n in ((None, 1), ("de", 37), ("en", 4), ("é", 18), ("", 2))
            for i in range(n)]
    rows += [(3, "en", "xxx"), (None, "en", "")]  # a repeated row and one without an id
    table = spark.createDataFrame(rows, "id bigint, lang string, text string").withColumns(
        {c: F.lit(1.5) for c in ("extra", "tree", "node", "at", "size", "root")})
    leaf = lambda r: H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r])
    got = manifest.prove(table.withColumn("leaf", manifest.row_digest("id", "lang", "text")), "lang", "id")
    got = got.withColumn("again", manifest.folded(F.col("leaf"), F.col("proof"), F.col("places"))).collect()
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == g) for g in groups}
    subroots = {g: plain_tree([x[2] for x in leaves]) for g, leaves in trees.items()}
    root, tops = plain_tree([subroots[g][0] for g in groups])
    expected = sorted((x[2], subroots[g][0], root, proof + tops[k], root)
                      for k, g in enumerate(groups) for x, proof in zip(trees[g], subroots[g][1]))
    assert sorted((r.leaf, r.subroot, r.root, r.proof, r.again) for r in got) == expected
    assert {(r.extra, r.tree, r.node, r["at"], r.size) for r in got} == {(1.5,) * 5}


def test_a_changed_row_leads_elsewhere_and_no_rows_give_none(spark):
    table = spark.range(9).withColumn("leaf", manifest.row_digest("id")).withColumn("lang", F.lit("en"))
    got = manifest.prove(table, "lang", "id")
    other = got.withColumn("bad", manifest.folded(F.sha2("leaf", 256), F.col("proof"), F.col("places")))
    assert other.where("bad = root").isEmpty()
    assert manifest.prove(table.where("false"), "lang", "id").count() == 0
