"""Scans over ranges and blocks against plain loops."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.topics import topic
from zonewise.operators import cache_size, scans


@pytest.fixture(scope="module")
def rows(spark):
    chance = random.Random(1)
    data = [(k, chance.choice([5, 5, 5, *range(30)]), chance.randint(0, 99)) for k in range(300)]  # a busy instant
    return data, spark.createDataFrame(data, "id long, t long, v long").repartition(5)


@pytest.fixture(autouse=True)
def several_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rows_are_numbered_over_ranges(rows):
    data, df = rows
    got = {r.id: r.n for r in scans.numbered(df, [F.desc("t"), F.asc("id")], "n").collect()}
    assert got == {r[0]: n for n, r in enumerate(sorted(data, key=lambda r: (-r[1], r[0])), 1)}
    assert scans.numbered(df.limit(0), [F.col("id")], "n").count() == 0


@pytest.mark.parametrize("strict", [True, False])
def test_running_max_over_all_rows(rows, strict):
    data, df = rows
    got = {r.id: r.most for r in scans.running_max(df, "v", "t", "most", tie=["id"], strict=strict).collect()}
    for i, t, _ in data:
        assert got[i] == max((v for j, u, v in data if u < t or not strict and (u, j) <= (t, i)), default=None)


def test_running_sum(rows):
    data, df = rows
    got = {r.id: r.total for r in scans.running_sum(df, "v", "id", "total", bucket=7).collect()}
    assert got == {i: sum(v for j, _, v in data if j <= i) for i, _, _ in data}


def test_count_below():
    chance = np.random.default_rng(0)
    for size in (1, 2, 17, 100):
        values, start, end, limit = (chance.integers(0, n, size) for n in (20, size, size + 1, 25))
        assert cache_size.count_below(values, start, end, limit).tolist() == [int((values[a:b] < v).sum()) for a, b, v in zip(start, end, limit)]


@pytest.mark.parametrize("block", [4, 7, 1000])
def test_cache_sizes_equal_a_count_of_keys_in_between(spark, block):
    chance = random.Random(9)
    zones = [chance.choice("aaabcdefghij") for _ in range(90)]  # requests made up for the test
    log = topic(spark, [(k // 2, {"operacion": "Q1", "zona_id": z, "confidence_min": 0.5}, k % 2) for k, z in enumerate(zones)] + [(99, "oops")])
    distances = [len(set(zones[max(j for j in range(k) if zones[j] == z) + 1:k])) for k, z in enumerate(zones) if z in zones[:k]]
    got = [tuple(r) for r in cache_size.cache_size_curve(log, block).orderBy("capacity").collect()]
    want = [(c, 90, sum(d < c for d in distances)) for c in range(1, len(set(zones)) + 1)]
    assert got == [(*w, w[2] / 90) for w in want]
    assert cache_size.cache_size_curve(log.limit(0)).count() == 0
