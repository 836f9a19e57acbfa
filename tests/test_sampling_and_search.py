"""Exact stratified sampling and exact nearest-neighbour search, against brute force."""

import math
from collections import Counter

import numpy as np
import pytest

from revpulse.operators import retrieval, reviews


def _groups(spark):
    # One hot group holding about a third of the rows, many small groups,
    # repeated rows and rows with a null key.
    rows = [("hot", 5, f"text {i % 7}") for i in range(300)]
    rows += [(f"p{g}", g % 5 + 1, f"review {g} {i}") for g in range(60) for i in range(g % 9 + 1)]
    rows += [("p1", 2, "same words")] * 4
    rows += [(None, 3, "no product"), ("p2", None, "no rating")]
    return spark.createDataFrame(rows, "product string, rating int, review_text string")


@pytest.mark.parametrize("bucket_rows", [1_000_000, 7])
def test_stratified_sample_takes_exact_share_of_every_group(spark, bucket_rows):
    df = _groups(spark)
    got = reviews.stratified_sample(df, ["product", "rating"], "0.3", 42, bucket_rows=bucket_rows).collect()
    sizes = Counter((r["product"], r["rating"]) for r in df.collect()
                    if r["product"] is not None and r["rating"] is not None)
    kept = Counter((r["product"], r["rating"]) for r in got)
    assert kept == {g: max(1, math.floor(n * 0.3)) for g, n in sizes.items()}
    all_rows = Counter(tuple(r) for r in df.collect())
    assert not Counter(tuple(r) for r in got) - all_rows


def test_stratified_sample_is_the_same_with_and_without_buckets(spark):
    df = _groups(spark)
    one = Counter(tuple(r) for r in reviews.stratified_sample(df, ["product", "rating"], "0.3", 9).collect())
    many = Counter(tuple(r) for r in reviews.stratified_sample(df, ["product", "rating"], "0.3", 9,
                                                                bucket_rows=5).collect())
    assert one == many


def _vectors(spark):
    rng = np.random.default_rng(11)
    docs = [(i, rng.normal(size=4).round(2).tolist()) for i in range(1, 120)]
    docs.append((500, docs[0][1]))       # an exact tie with document 1
    docs.append((501, None))             # no vector
    docs.append((502, [1.0, 2.0]))       # a vector of another length
    docs += [(i, [math.nan] * 4) for i in range(600, 603)]  # never near anything
    qs = [(q, rng.normal(size=4).round(2).tolist()) for q in range(1, 9)]
    qs.append((9, docs[0][1]))
    qs.append((10, None))
    d = spark.createDataFrame(docs, "doc_id long, vector array<double>")
    q = spark.createDataFrame(qs, "question_id long, vector array<double>")
    return d, q, docs, qs


def _brute_force(docs, qs, k):
    out = []
    for qid, qv in qs:
        if qv is None:
            continue
        cands = [(math.sqrt(sum((a - b) ** 2 for a, b in zip(v, qv))), did) for did, v in docs
                 if v is not None and len(v) == len(qv) and not math.isnan(v[0])]
        for rank, (dist, did) in enumerate(sorted(cands)[:k], 1):
            out.append((qid, rank, did, round(dist, 9)))
    return sorted(out)


@pytest.mark.parametrize("max_block_bytes", [64 << 20, 200])
def test_similarity_search_matches_brute_force(spark, max_block_bytes):
    d, q, docs, qs = _vectors(spark)
    got = retrieval.similarity_search(d, q, k=5, max_block_bytes=max_block_bytes).collect()
    assert sorted((r[0], r[1], r[2], round(r[3], 9)) for r in got) == _brute_force(docs, qs, 5)


def test_few_distances_are_worked_out_in_full(monkeypatch):
    rng = np.random.default_rng(5)
    docs, questions = rng.normal(size=(4000, 8)) + 50, rng.normal(size=(60, 8)) + 50
    docs[::7] = docs[0]  # many exact ties
    docs[5], docs[6], docs[9], questions[3] = np.nan, np.inf, 1e25, 1e25
    found = retrieval._Nearest(questions, 5, 1000)
    sizes, merge = [], found.merge
    monkeypatch.setattr(found, "merge", lambda: sizes.append(sum(len(f[0]) for f in found.found)) or merge())
    ids = rng.permutation(4000)
    for part in np.array_split(np.arange(4000), 3):
        found.add(ids[part], docs[part])
    question, doc, distance = found.merge()
    assert sum(sizes) < 0.1 * docs.shape[0] * questions.shape[0]
    for q, vector in enumerate(questions):
        total = np.zeros(4000)
        for i in range(8):
            total += (docs[:, i] - vector[i]) ** 2
        want = np.lexsort((ids, np.sqrt(total)))[:5]
        assert doc[question == q].tolist() == ids[want].tolist()
        assert distance[question == q].tolist() == np.sqrt(total)[want].tolist()


def test_prompts_hold_hits_in_rank_order(spark):
    hits = spark.createDataFrame([(1, 2, 20, 0.5), (1, 1, 10, 0.1), (2, 1, 30, 0.0)],
                                 "question_id long, rank int, doc_id long, distance double")
    docs = spark.createDataFrame([(10, "first"), (20, "second"), (30, "third")], "doc_id long, text string")
    qs = spark.createDataFrame([(1, "why?"), (2, "how?"), (3, "no hits")], "question_id long, question string")
    got = {r["question_id"]: r for r in retrieval.build_prompts(hits, docs, qs).collect()}
    assert set(got) == {1, 2}
    assert got[1]["doc_ids"] == [10, 20] and got[1]["context"] == "first\n\nsecond"
    assert got[1]["prompt"] == retrieval.PROMPT_TEMPLATE % ("first\n\nsecond", "why?")
