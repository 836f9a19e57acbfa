"""Exact top-n per group against sorting each group in Python."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from revpulse.operators.ranking import top_n_per_group


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_top_n_matches_sorting_each_group(spark, buckets):
    rnd = random.Random(5)
    # One hot group with a third of the rows, small groups, tied scores,
    # a group smaller than n and a null group key.
    rows = [("hot", i, rnd.randint(0, 20)) for i in range(600)]
    rows += [(f"g{g}", i, rnd.randint(0, 5)) for g in range(40) for i in range(g % 30 + 1)]
    rows += [(None, i, i % 3) for i in range(7)]
    df = spark.createDataFrame(rows, "grp string, item long, score int")
    got = top_n_per_group(df, ["grp"], [F.desc("score"), F.asc("item")], 5, buckets=buckets).collect()
    groups = defaultdict(list)
    for g, item, score in rows:
        groups[g].append((-score, item))
    want = [(g, r, item, -neg) for g, vals in groups.items() for r, (neg, item) in enumerate(sorted(vals)[:5], 1)]

    def key(t):
        return (t[0] is not None, t[0] or "", t[1])

    assert sorted(((x["grp"], x["rank"], x["item"], x["score"]) for x in got), key=key) == sorted(want, key=key)
