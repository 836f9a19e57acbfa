"""The document manifest against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from revpulse.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def proofs(leaves):
    """The root over these digests, and each one's siblings, lowest level first."""
    found, level, covers = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(i, min(i + 8, len(level))) for i in range(0, len(level), 8)]
        for run in runs:
            for own in run:
                for leaf in covers[own]:
                    found[leaf] += [level[i] for i in run if i != own]
        covers = [[leaf for i in run for leaf in covers[i]] for run in runs]
        level = [digest(*(level[i] for i in run)) for run in runs]
    return level[0], found


def test_manifest_matches_plain_trees(spark):
    langs = ["en"] * 130 + ["de"] * 9 + [None] * 8 + ["é", ""] + [f"l{i}" for i in range(7)]
    rows = [(i * 7 % 1009, f"Text É {i}", lang, "s" if i % 3 else None, i, "x") for i, lang in enumerate(langs)]
    rows += [(2000, None, "en", "s", None, "x"), (2001, "", "en", "s", 0, "x"), (2001, "", "en", "s", 0, "x"), (None, "A" * 100_000, "de", "s", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, root string")
    got = manifest.proof_digests(manifest.prove_documents(
        docs.repartition(5).withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))), "received"))

    def place(row):
        return row[0] is not None, row[0], record(row[0], row[3], row[2], row[4], row[1])

    order = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    parts = {lang: sorted((place(r) for r in rows if r[2] == lang)) for lang in order}
    trees = {lang: proofs([leaf for *_, leaf in own]) for lang, own in parts.items()}
    root, above = proofs([trees[lang][0] for lang in order])
    want = [(own[i][1], own[i][2], trees[lang][0], root, digest(*below, *rest))
            for (lang, own), rest in zip(parts.items(), above) for i, below in enumerate(trees[lang][1])]
    rows_got = got.collect()
    assert sorted((tuple(r)[:5] for r in rows_got), key=str) == sorted(want, key=str)
    texts = {r[0]: r[1] for r in rows}
    for r in rows_got:
        assert r.verified == (r.folded_root == root) == (r.doc_id is None or r.doc_id % 3 > 0 or texts[r.doc_id] in (None, ""))


def test_small_manifests(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    assert manifest.prove_documents(spark.createDataFrame([], schema)).count() == 0
    one = manifest.proof_digests(manifest.prove_documents(spark.createDataFrame([(1, "a", None, None, 1)], schema))).first()
    assert one.leaf == one.subroot == one.root == record(1, None, None, 1, "a") and one.proof_sha256 == digest() and one.verified
