"""Hard negatives against a scan of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from revpulse.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, score string"


def scanned(rows, is_anchor, positives=5, negatives=5):
    """All of it by sorting every row for every anchor."""
    rows = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v, *_ in rows
            if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, own in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted(((-sum(a * b for a, b in zip(own, v)), i, y) for i, y, v in rows if i != anchor))
        for top, positive, _ in [r for r in scored if r[2] == label][:positives]:
            near = [(s, i) for s, i, y in scored if y != label and 80 * -top <= 100 * -s <= 100 * -top][:negatives]
            found += [(anchor, positive, k, i, -top, -s) for k, (s, i) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("sizes", [(16384, 2048), (40, 7)])
def test_negatives_match_a_full_scan(spark, monkeypatch, sizes):
    rng = random.Random(5)
    for name, size in zip(("ROWS", "ANCHORS"), sizes):
        monkeypatch.setattr(hard_negatives, name, size)
    centres = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(4)]
    rows = []
    for i in range(400):
        v = [c + rng.gauss(0, 0.8) for c in centres[rng.randrange(4)]]
        rows.append((i, rng.randrange(3), [x / math.hypot(*v) for x in v], "x"))
    rows += [(500 + i, i % 3, rows[0][2], "x") for i in range(30)]  # ties
    rows += [(600, None, rows[1][2], "x"), (601, 1, None, "x"), (602, 1, [0.5, None], "x"), (603, 1, [float("nan")], "x"),
             (604, 1, [float("inf")], "x"), (605, 1, [0.5] * 3, "x"), (606, 2, [], "x"), (610, 7, rows[2][2], "x")]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == scanned(rows, lambda i: i % 10 == 0) != []


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
