"""Hard negatives against a plain search over all pairs."""

import math
import random

import numpy as np
import pytest

from smogline.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, slot string"


def plain(rows, anchors):
    """Every anchor against every row, one window at a time."""
    def valid(r):
        return None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])

    def score(a, b):
        return sum(math.floor(x * 256) * math.floor(y * 256) for x, y in zip(a[1], b[1]))

    out = []
    rows = [r for r in rows if valid(r)]
    for a in filter(valid, anchors):
        ranked = sorted((-score(a, r), r[0], r[2]) for r in rows)
        for minus, positive, _ in [x for x in ranked if x[2] == a[2] and x[1] != a[0]][:5]:
            fits = [x for x in ranked if x[2] != a[2] and 50 * -minus <= 100 * -x[0] <= 95 * -minus]
            out += [(a[0], positive, rank + 1, x[1], -minus, -x[0]) for rank, x in enumerate(fits[:3])]
    return sorted(out)


def vectors(n: int, seed: int = 3):
    r = random.Random(seed)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(n):
        c = centres[i % 4]
        # half-steps make many scores equal
        rows.append((i, [float(np.float32(round((x + r.gauss(0, 0.5)) * 2) / 2)) for x in c], r.randrange(3), 0.5, "x"))
    return rows


@pytest.mark.parametrize("block", [7, 2048])
def test_equals_plain_search(spark, block):
    rows = vectors(400) + [
        (1000, None, 1, 0.0, ""), (1001, [1.0, float("nan")], 1, 0.0, ""), (1002, [1.0, None, 0.0], 2, 0.0, ""), (1003, [2.0] * 6, None, 0.0, ""),
        (1004, [], 1, 0.0, ""), (1005, [1.5, 0.5], 2, 0.0, ""), (1006, [float("inf")] * 6, 2, 0.0, ""), (None, [1.0] * 6, 1, 0.0, ""),
        *[(2000 + i, [1.0, -1.0, 0.5, 0.0, 0.0, 2.0], i % 2, 0.0, "") for i in range(150)]]  # one vector many times
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    anchors = [r for r in rows if r[0] is not None and r[0] % 20 in (0, 5)]
    found = H.hard_negatives(df, df.filter("vec_id % 20 in (0, 5)"), block=block)
    result = sorted(map(tuple, found.collect()))
    assert result == plain(rows, anchors) and len(result) > 100
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_no_anchors_no_positives_and_no_rows(spark):
    df = spark.createDataFrame(vectors(40), SCHEMA)
    assert H.hard_negatives(df, df.limit(0)).count() == 0
    assert H.hard_negatives(df.limit(0), df.limit(0)).count() == 0
    alone = spark.createDataFrame([(1, [1.0], 1, 0.0, ""), (2, [1.0], 2, 0.0, "")], SCHEMA)
    assert H.hard_negatives(alone, alone).count() == 0


def test_huge_components_keep_exact_order():
    rows, anchors = np.array([[2.0 ** 40, 1.0], [2.0 ** 40, 2.0]]), np.array([[2.0 ** 20, 1.0]])
    assert H.scores(rows, anchors).tolist() == [[2 ** 60 + 1], [2 ** 60 + 2]]
    assert H.scores(np.array([[1e30]]), np.array([[-1e30]])).tolist() == [[-((1 << 63) - 1)]]
