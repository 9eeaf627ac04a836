"""Hard negatives against a search of all pairs. All vectors are made up."""

import random

from pyspark.sql import functions as F

from ludus.llm.hard_negatives import hard_negatives

SCHEMA = "id long, label int, vector array<long>"


def by_brute_force(rows, is_anchor, k=5):
    found = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, label, vector in rows:
        if not is_anchor(i):
            continue
        order = sorted((-score(vector, v), j, other) for j, other, v in rows if j != i)
        for best, j, _ in [o for o in order if o[2] == label][:k]:
            near = [o for o in order if o[2] != label and 80 * -best <= 100 * -o[0] <= 100 * -best][:k]
            found |= {(i, j, n, o[1], -best, -o[0]) for n, o in enumerate(near, 1)}
    return found


def test_equals_brute_force_with_ties_and_zero_vectors(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), [rng.randint(-4, 4) for _ in range(5)]) for i in range(400)]
    rows += [(i, i % 3, [1, 2, 3, 2, 1]) for i in range(400, 460)] + [(i, i % 3, [0] * 5) for i in range(460, 480)]
    odd = [(900, None, [1] * 5), (901, 1, None), (902, 1, [1, None, 1, 1, 1]), (None, 1, [1] * 5), rows[0]]
    frame = spark.createDataFrame(rows + odd, SCHEMA).withColumn("score", F.lit("extra column"))
    for block in (50, 20_000):
        got = hard_negatives(frame, F.col("id") % 20 == 0, block_vectors=block).collect()
        assert len(got) == len({tuple(r) for r in got})
        assert {tuple(r) for r in got} == by_brute_force(rows, lambda i: i % 20 == 0)


def test_large_components_and_short_vectors_are_exact(spark):
    rng = random.Random(4)
    rows = [(i, i % 2, [rng.randint(1, 2**30) for _ in range(3)]) for i in range(40)] + [(99, 0, [2**30])]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 9 == 0).collect()
    assert {tuple(r) for r in got} == by_brute_force(rows, lambda i: i % 9 == 0)


def test_without_rows_or_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") == 1).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, 1, [1]), (2, 2, [1])], SCHEMA), F.col("id") == 3).count() == 0
