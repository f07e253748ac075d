"""Zone queries on small hand-built tables: thresholds, empty matches, ties, histogram edges."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonewise.operators import zones as Z
from zonewise.sources.tables import FEATURES_SCHEMA, ZONE_AREAS_SCHEMA

FEATURES = [(1, "Z1", 100.0, 0.25), (2, "Z1", 200.0, 0.5), (3, "Z1", 300.0, 0.625), (4, "Z1", 400.0, 0.75),
            (5, "Z1", 500.0, 1.0), (6, "Z2", 50.0, 0.5), (7, "Z2", 150.0, 0.125), (8, "Z9", 80.0, 0.875),
            # odd rows: NaN and null confidence, null area, zone variants, a repeated row
            (9, "Z1", 999.0, float("nan")), (10, "Z1", 999.0, None), (11, "Z1", None, 0.9), (12, "z1", 5.0, 0.9),
            (13, " Z1", 5.0, 0.9), (2, "Z1", 200.0, 0.5)]
AREAS = [("Z1", 0.625), ("Z2", 0.75), ("Z3", 1.2), ("Z4", 0.9), ("Z5", 1.1)]


@pytest.fixture(scope="module")
def features(spark):
    return spark.createDataFrame(FEATURES, FEATURES_SCHEMA)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(AREAS, ZONE_AREAS_SCHEMA)


def params(spark, rows):
    return spark.createDataFrame(rows, "zone string, min_confidence double")


def as_dict(df, key_cols, val):
    return {tuple(r[c] for c in key_cols): r[val] for r in df.collect()}


def test_count_is_inclusive_and_counts_repeats(spark, features):
    got = as_dict(Z.zone_count(features, params(spark, [("Z1", 0.5), ("Z1", 0.0), ("Z3", 0.5), ("z1", 0.5)])),
                  ["zone", "min_confidence"], "feature_count")
    # 0.5, 0.625, 0.75, 1.0, the repeated 0.5 and the null-area 0.9 row
    assert got[("Z1", 0.5)] == 6
    assert got[("Z1", 0.0)] == 7
    assert got[("Z3", 0.5)] == 0
    assert got[("z1", 0.5)] == 1


def test_area_stats_skip_null_areas_and_zero_when_empty(spark, features):
    rows = {(r.zone, r.min_confidence): r for r in
            Z.zone_area_stats(features, params(spark, [("Z1", 0.5), ("Z3", 0.5)])).collect()}
    assert rows[("Z1", 0.5)].total_area == pytest.approx(1600.0)
    assert rows[("Z1", 0.5)].avg_area == pytest.approx(320.0)
    assert rows[("Z3", 0.5)].avg_area == 0.0 and rows[("Z3", 0.5)].total_area == 0.0


def test_area_stats_all_null_areas(spark):
    f = spark.createDataFrame([(1, "Z1", None, 0.9)], FEATURES_SCHEMA)
    r = Z.zone_area_stats(f, params(spark, [("Z1", 0.5)])).collect()[0]
    assert r.total_area == 0.0 and r.avg_area is None


def test_density_uses_zone_area_and_defaults_unlisted(spark, features, zones):
    got = as_dict(Z.zone_density(features, params(spark, [("Z1", 0.5), ("Z9", 0.5), ("Z3", 0.5)]), zones),
                  ["zone", "min_confidence"], "density")
    assert got[("Z1", 0.5)] == pytest.approx(6 / 0.625)
    assert got[("Z9", 0.5)] == pytest.approx(1.0)
    assert got[("Z3", 0.5)] == 0.0


def test_compare_density_tie_goes_to_b(spark, features, zones):
    pairs = spark.createDataFrame([("Z1", "Z2", 0.5), ("Z3", "Z4", 0.5), ("Z2", "Z1", 0.5)],
                                  "zone_a string, zone_b string, min_confidence double")
    rows = {(r.zone_a, r.zone_b): r for r in Z.compare_density(features, pairs, zones).collect()}
    assert rows[("Z1", "Z2")].winner == "Z1"
    assert rows[("Z1", "Z2")].density_b == pytest.approx(4 / 3)
    assert rows[("Z3", "Z4")].winner == "Z4"
    assert rows[("Z2", "Z1")].density_a == rows[("Z1", "Z2")].density_b


def hist(spark, features, zone, c, bins):
    p = spark.createDataFrame([(zone, c, bins)], "zone string, min_confidence double, bins int")
    r = Z.confidence_histogram(features, p).collect()[0]
    return [(h.interval, h.frequency) for h in r.histogram]


def test_histogram_value_on_an_edge(spark, features):
    assert hist(spark, features, "Z1", 0.5, 2) == [("(0.5, 0.75]", 4), ("(0.75, 1.0]", 2)]


def test_histogram_empty_bin_and_lowered_first_edge(spark, features):
    assert [f for _, f in hist(spark, features, "Z1", 0.5, 4)] == [3, 1, 0, 2]
    assert hist(spark, features, "Z1", 0.0, 3)[0][0] == "(0.249, 0.5]"


def test_histogram_single_value_and_no_match(spark, features):
    assert hist(spark, features, "Z2", 0.5, 2) == [("(0.4995, 0.5]", 1), ("(0.5, 0.5005]", 0)]
    assert hist(spark, features, "Z3", 0.5, 5) == []


CONFIDENCES = st.floats(min_value=-0.1, max_value=2.0, allow_nan=False).filter(lambda x: x == 0 or abs(x) >= 1e-6)


@settings(max_examples=8, deadline=None)
@given(values=st.lists(CONFIDENCES, min_size=1, max_size=40), bins=st.integers(min_value=1, max_value=15))
def test_histogram_matches_pandas_cut(spark, values, bins):
    f = spark.createDataFrame([(i, "Z1", 1.0, v) for i, v in enumerate(values)], FEATURES_SCHEMA)
    got = hist(spark, f, "Z1", -1.0, bins)
    c = pd.cut(pd.Series(values), bins).value_counts(sort=False)
    assert got == [(str(iv), int(n)) for iv, n in c.items()]
    assert sum(n for _, n in got) == len(values)


def test_zone_report_includes_seen_variants(spark, features, zones):
    rows = Z.zone_report(features, zones).collect()
    zones_seen = {r.zone for r in rows}
    assert {"Z1", "Z2", "Z3", "Z4", "Z5", "Z9", "z1", " Z1"} <= zones_seen
    assert len(rows) == len(zones_seen) * 4


def test_ranking_shares_ranks(spark, zones):
    f = spark.createDataFrame([(1, "Z1", 1.0, 0.9), (2, "Z2", 1.0, 0.9)], FEATURES_SCHEMA)
    z = spark.createDataFrame([("Z1", 1.0), ("Z2", 1.0), ("Z3", 1.0)], ZONE_AREAS_SCHEMA)
    got = {r.zone: r.density_rank for r in Z.zone_density_ranking(f, z).collect()}
    assert got == {"Z1": 1, "Z2": 1, "Z3": 3}


def test_validate_features_reasons(spark):
    f = spark.createDataFrame([(1, None, -1.0, float("nan")), (2, "Z1", None, 1.5), (3, "Z1", 10.0, 0.5),
                               (4, "Z1", 0.0, None)], FEATURES_SCHEMA)
    got = {r.feature_id: r.reasons for r in Z.validate_features(f).collect()}
    assert got == {1: ["area_not_positive", "confidence_nan", "zone_null"],
                   2: ["area_null", "confidence_out_of_range"], 4: ["area_not_positive", "confidence_null"]}


def test_with_zone_area_keeps_every_row(spark, features, zones):
    out = Z.features_with_zone_area(features, zones)
    assert out.count() == len(FEATURES)
    assert out.where(F.col("zone") == "z1").first().zone_area == 1.0


def test_python_float_text_matches_repr(spark):
    from zonewise.functions.text import python_float_text
    vals = [0.5, 1.0, 0.3, 1e-05, 0.0001, 0.00012345, 12345678.9, 1e7, 0.1 + 0.2, -2.5e-06, 0.0, 100.0, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.t for r in df.select(python_float_text(F.col("x")).alias("t")).collect()]
    assert got == [repr(v) for v in vals]
    assert np.isfinite(vals).all()
