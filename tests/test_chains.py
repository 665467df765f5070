import random

from marketframe.operators.chains import follow


def test_chains_equal_a_walk(spark):
    rng = random.Random(6)
    links = [(k, i, i + rng.randint(1, most) if i < 400 or rng.random() < 0.9 else None) for k, most in (("A", 1), ("B", 4), ("C", 90)) for i in range(500)]
    links += [("D", 7, None), ("E", 1, 2)]
    starts = [("A", 3), ("B", 0), ("C", 0), ("D", 7), ("E", 1), ("F", 5)]
    got = follow(spark.createDataFrame(starts, "k string, i long"), spark.createDataFrame(links, "k string, i long, j long"), ["k"], "i", "j").collect()
    after, want = {(k, i): j for k, i, j in links}, []
    for k, i in starts:
        while i is not None:
            want.append((k, i))
            i = after.get((k, i))
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 500


def test_no_starts_reach_nothing(spark):
    links = spark.createDataFrame([("A", 1, 2)], "k string, i long, j long")
    assert follow(links.limit(0), links, ["k"], "i", "j").count() == 0
