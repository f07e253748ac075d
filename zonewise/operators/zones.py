"""Zone queries over the feature table: Q1 count, Q2 area statistics, Q3
density, Q4 density comparison and Q5 confidence histogram, for whole tables
of parameters at once.

A feature row matches a parameter (zone z, threshold c) when its zone equals z
exactly and its confidence is not null, not NaN and at least c.

Thresholds are handled as bands: the distinct thresholds of each zone are
sorted, every feature row is placed once in the band of the thresholds it
passes, and the per-band partial aggregates are summed from the top band
down.  Each row is read once however many thresholds a zone has, the
aggregation combines map-side (so a zone holding a third of the rows costs
nothing extra), and only per-band totals cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewise.functions.text import python_float_text
from zonewise.operators.common import bounded_broadcast, held, valid_confidence

# Parameter grid of the reference zone queries.
GRID_THRESHOLDS = (0.3, 0.5, 0.7)
GRID_BINS = (5, 10, 15)
EXTRA_ZONE = "Z9"  # a zone the dimension does not list
REPORT_THRESHOLDS = (0.0, 0.3, 0.5, 0.7)
DEFAULT_AREA = 1.0  # surface area assumed for an unlisted zone
EDGE_ADJUST = 0.001  # pandas-style widening of the histogram range
LABEL_PRECISION = 3  # least digits of a histogram edge label
LABEL_PRECISION_MAX = 19


def matches(zone: str, min_confidence: float) -> Column:
    return (F.col("zone") == F.lit(zone)) & valid_confidence() & (F.col("confidence") >= F.lit(min_confidence))


def filter_features(features: DataFrame, zone: str, min_confidence: float) -> DataFrame:
    """The rows one zone query reads; literal predicates reach the Parquet scan."""
    return features.where(matches(zone, min_confidence))


def with_zone_area(df: DataFrame, zones: DataFrame, zone_col: str = "zone",
                   out: str = "zone_area") -> DataFrame:
    """Attach the listed surface area of ``zone_col``, or 1.0 for an unlisted zone."""
    dim = bounded_broadcast(zones.select(F.col("zone").alias("_dim_zone"), F.col("zone_area").alias("_dim_area")))
    return (df.join(dim, df[zone_col] == dim["_dim_zone"], "left")
              .withColumn(out, F.coalesce(F.col("_dim_area"), F.lit(DEFAULT_AREA)))
              .drop("_dim_zone", "_dim_area"))


def sorted_cuts(points: DataFrame, point: str) -> DataFrame:
    """Per zone: its distinct points in order (cuts), and the powers of two that a binary search in them steps by."""
    cuts = points.groupBy("zone").agg(F.array_sort(F.collect_set(point)).alias("cuts"))
    powers = F.sequence(F.floor(F.log2(F.size("cuts"))).cast("int"), F.lit(0), F.lit(-1))
    return bounded_broadcast(cuts.where(F.size("cuts") > 0).withColumn("steps", F.transform(powers, lambda k: F.pow(F.lit(2.0), k).cast("int"))))


def cuts_before(value: str, or_equal: bool = False) -> Column:
    """How many of the row's cuts are smaller than the value (or as large), found by binary search."""
    def further(at: Column, step: Column) -> Column:
        cut = F.get("cuts", at + step - 1)
        return F.when(cut <= F.col(value) if or_equal else cut < F.col(value), at + step).otherwise(at)

    return F.aggregate("steps", F.lit(0), further)


def _cumulate(bands: DataFrame, agg: DataFrame) -> DataFrame:
    """Sum per-band aggregates from the top band down: band j holds the rows
    passing threshold j but not j + 1, so the suffix sum is threshold j's total."""
    w = Window.partitionBy("zone").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, 0)
    j = bands.join(agg, ["zone", "band"], "left")
    return j.select(
        "zone", "min_confidence",
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long").alias("feature_count"),
        F.coalesce(F.sum("n_area").over(w), F.lit(0)).cast("long").alias("area_count"),
        F.sum("sum_area").over(w).alias("area_sum"),
        F.min("lo").over(w).alias("lo"),
        F.max("hi").over(w).alias("hi"),
    )


def _band_aggregate(rows: DataFrame) -> DataFrame:
    return rows.groupBy("zone", "band").agg(
        F.count(F.lit(1)).alias("n"), F.count("area").alias("n_area"), F.sum("area").alias("sum_area"),
        F.min("confidence").alias("lo"), F.max("confidence").alias("hi"))


def threshold_stats(features: DataFrame, params: DataFrame) -> DataFrame:
    """Per distinct (zone, min_confidence) of ``params``: matching row count, count
    and sum of non-null areas, and the least and greatest matching confidence."""
    p = params.where(F.col("zone").isNotNull() & F.col("min_confidence").isNotNull())
    cuts = sorted_cuts(p, "min_confidence")
    rows = (features.where(valid_confidence()).select("zone", "area", "confidence")
            .join(cuts, "zone")
            .withColumn("band", cuts_before("confidence", or_equal=True))
            .where(F.col("band") > 0))
    bands = cuts.select("zone", F.posexplode("cuts").alias("pos", "min_confidence")) \
                .select("zone", (F.col("pos") + 1).alias("band"), "min_confidence")
    return _cumulate(bands, _band_aggregate(rows))


def fixed_threshold_stats(features: DataFrame, thresholds: Sequence[float]) -> tuple[DataFrame, DataFrame]:
    """Like ``threshold_stats`` for one threshold list shared by every zone, in a
    single pass that needs no join.  Also returns the distinct non-null zones seen."""
    cuts = sorted(set(float(t) for t in thresholds))
    arr = F.array(*[F.lit(t) for t in cuts])
    rows = (features.where(F.col("zone").isNotNull()).select("zone", "area", "confidence")
            .withColumn("band", F.when(valid_confidence(),
                                       F.size(F.filter(arr, lambda t: t <= F.col("confidence")))).otherwise(0)))
    agg = held(_band_aggregate(rows))
    seen = agg.select("zone").distinct()
    bands = seen.select("zone", F.posexplode(arr).alias("pos", "min_confidence")) \
                .select("zone", (F.col("pos") + 1).alias("band"), "min_confidence")
    return _cumulate(bands, agg.where(F.col("band") > 0)), seen


def _finish_stats(params: DataFrame, stats: DataFrame) -> DataFrame:
    j = params.join(stats, ["zone", "min_confidence"], "left")
    n = F.coalesce(F.col("feature_count"), F.lit(0)).cast("long")
    return (j.withColumn("feature_count", n)
             .withColumn("total_area", F.when(n > 0, F.coalesce(F.col("area_sum"), F.lit(0.0))).otherwise(F.lit(0.0)))
             .withColumn("avg_area", F.when(n > 0, F.try_divide(F.col("area_sum"), F.col("area_count")))
                         .otherwise(F.lit(0.0)))
             .drop("area_count", "area_sum"))


def zone_stats(features: DataFrame, params: DataFrame) -> DataFrame:
    """Q1 and Q2 for every distinct (zone, min_confidence) in ``params``:
    feature_count, avg_area, total_area, plus lo/hi of the matching confidences."""
    p = params.select("zone", "min_confidence").distinct()
    return _finish_stats(p, threshold_stats(features, p))


def zone_count(features: DataFrame, params: DataFrame) -> DataFrame:
    return zone_stats(features, params).select("zone", "min_confidence", "feature_count")


def zone_area_stats(features: DataFrame, params: DataFrame) -> DataFrame:
    return zone_stats(features, params).select("zone", "min_confidence", "avg_area", "total_area")


def density(count: Column, area: Column) -> Column:
    return F.try_divide(count.cast("double"), area)


def zone_density(features: DataFrame, params: DataFrame, zones: DataFrame) -> DataFrame:
    """Q3: matching rows divided by the zone's listed area (1.0 when unlisted)."""
    s = with_zone_area(zone_stats(features, params), zones)
    return s.select("zone", "min_confidence", "zone_area",
                    density(F.col("feature_count"), F.col("zone_area")).alias("density"))


def compare_density(features: DataFrame, pairs: DataFrame, zones: DataFrame) -> DataFrame:
    """Q4: both densities at one threshold and the winner; a tie goes to zone_b."""
    sides = (pairs.select(F.col("zone_a").alias("zone"), "min_confidence")
             .unionByName(pairs.select(F.col("zone_b").alias("zone"), "min_confidence")))
    d = zone_density(features, sides, zones).select("zone", "min_confidence", "density")
    da = d.select(F.col("zone").alias("zone_a"), "min_confidence", F.col("density").alias("density_a"))
    db = d.select(F.col("zone").alias("zone_b"), "min_confidence", F.col("density").alias("density_b"))
    out = pairs.join(da, ["zone_a", "min_confidence"], "left").join(db, ["zone_b", "min_confidence"], "left")
    return out.select("zone_a", "zone_b", "min_confidence", "density_a", "density_b",
                      F.when(F.col("density_a") > F.col("density_b"), F.col("zone_a"))
                       .otherwise(F.col("zone_b")).alias("winner"))


# -- Q5 ------------------------------------------------------------------------

def histogram_edges(lo: Column, hi: Column, bins: Column) -> Column:
    """Bin edges over [lo, hi]: ``bins`` equal steps, the last edge exactly hi,
    the first lowered by 0.1 % of the range; a single value is widened first."""
    same = lo == hi
    pad_lo = F.when(lo != 0, F.lit(EDGE_ADJUST) * F.abs(lo)).otherwise(F.lit(EDGE_ADJUST))
    pad_hi = F.when(hi != 0, F.lit(EDGE_ADJUST) * F.abs(hi)).otherwise(F.lit(EDGE_ADJUST))
    mn = F.when(same, lo - pad_lo).otherwise(lo)
    mx = F.when(same, hi + pad_hi).otherwise(hi)
    step = (mx - mn) / bins.cast("double")
    raw = F.transform(F.sequence(F.lit(0), bins),
                      lambda i: F.when(i == bins, mx).otherwise(i.cast("double") * step + mn))
    adj = (hi - lo) * F.lit(EDGE_ADJUST)
    return F.when(lo.isNull(), F.lit(None)).otherwise(
        F.transform(raw, lambda e, i: F.when((i == 0) & ~same, e - adj).otherwise(e)))


def _round_edge(e: Column, p: Column) -> Column:
    """Round to p decimals, or to p significant digits when |e| < 1."""
    digits = F.when(F.abs(e) < 1, -F.floor(F.log10(F.abs(e))) - 1 + p).otherwise(p)
    scale = F.pow(F.lit(10.0), digits)
    return F.when((e == 0) | F.isnan(e) | (F.abs(e) == float("inf")), e).otherwise(F.rint(e * scale) / scale)


def label_precision(edges: Column) -> Column:
    """The least precision from 3 that keeps all rounded edges distinct (else 3)."""
    n = F.size(edges)
    ok = F.filter(F.sequence(F.lit(LABEL_PRECISION), F.lit(LABEL_PRECISION_MAX)),
                  lambda p: F.size(F.array_distinct(F.transform(edges, lambda e: _round_edge(e, p)))) == n)
    return F.coalesce(F.try_element_at(ok, F.lit(1)), F.lit(LABEL_PRECISION))


def with_histogram_labels(df: DataFrame, edges: str = "edges", out: str = "labels") -> DataFrame:
    """Add ``(a, b]`` labels per bin.  Each step is its own projection so the
    precision and the edge texts are computed once per row, not once per bin."""
    shown = (df.withColumn("_precision", label_precision(F.col(edges)))
               .withColumn("_rounded", F.transform(edges, lambda e: _round_edge(e, F.col("_precision"))))
               .withColumn("_shown", F.transform("_rounded", python_float_text)))
    labels = F.transform(F.sequence(F.lit(1), F.size(edges) - 1),
                         lambda j: F.concat(F.lit("("), F.element_at("_shown", j), F.lit(", "),
                                            F.element_at("_shown", j + 1), F.lit("]")))
    return shown.withColumn(out, labels).drop("_precision", "_rounded", "_shown")


def confidence_histogram(features: DataFrame, params: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Q5 for every distinct (zone, min_confidence, bins) in ``params``.

    Two passes over the features: the band pass gives each parameter's range,
    the second counts rows between any two neighbouring edges or thresholds of
    the zone.  Rows of one such cell lie in the same bin of every parameter
    set, so only cells meet the parameters, not rows.  A cell is binned by the number of edges
    strictly below it, which makes bins right-closed; empty bins stay as 0 and
    no match gives an empty list.  ``stats`` may carry the ranges (zone,
    min_confidence, lo, hi) from an earlier band pass, to skip that pass.
    """
    hp = (params.where(F.col("bins").isNotNull() & (F.col("bins") >= 1))
                .select("zone", "min_confidence", F.col("bins").cast("int").alias("bins")).distinct())
    if stats is None:
        stats = threshold_stats(features, hp)
    stats = stats.select("zone", "min_confidence", "lo", "hi")
    hp = hp.join(stats, ["zone", "min_confidence"], "left") \
           .withColumn("edges", histogram_edges(F.col("lo"), F.col("hi"), F.col("bins")))
    probe = bounded_broadcast(hp.where(F.col("edges").isNotNull()).select(
        F.col("zone").alias("h_zone"), F.col("min_confidence").alias("h_conf"), F.col("bins").alias("h_bins"),
        "edges"))
    points = hp.where(F.col("edges").isNotNull()).select("zone", F.explode(F.array_append("edges", F.col("min_confidence"))).alias("point"))
    f = features.where(valid_confidence()).select("zone", "confidence").join(sorted_cuts(points, "point"), "zone")
    cell = f.select("zone", "confidence", cuts_before("confidence").alias("below"), cuts_before("confidence", or_equal=True).alias("reached"))
    f = cell.groupBy("zone", "below", "reached").agg(F.min("confidence").alias("confidence"), F.count("*").alias("n"))
    m = f.join(probe, (f["zone"] == probe["h_zone"]) & (f["confidence"] >= probe["h_conf"]))
    counts = (m.select("h_zone", "h_conf", "h_bins", "n",
                       F.size(F.filter("edges", lambda e: e < F.col("confidence"))).alias("bin"))
               .groupBy("h_zone", "h_conf", "h_bins", "bin").agg(F.sum("n").alias("count"))
               .groupBy("h_zone", "h_conf", "h_bins")
               .agg(F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("freq")))
    out = hp.join(counts, (hp["zone"].eqNullSafe(counts["h_zone"])) & (hp["min_confidence"] == counts["h_conf"])
                  & (hp["bins"] == counts["h_bins"]), "left")
    out = with_histogram_labels(out)
    labels = F.col("labels")
    hist = F.when(F.col("edges").isNull(),
                  F.array().cast("array<struct<interval:string,frequency:bigint>>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.col("bins")),
                    lambda j: F.struct(F.element_at(labels, j).alias("interval"),
                                       F.coalesce(F.try_element_at(F.col("freq"), j), F.lit(0)).cast("long")
                                        .alias("frequency"))))
    return out.select("zone", "min_confidence", "bins", hist.alias("histogram"))


# -- parameter grids and reports --------------------------------------------------

def grid_zones(zones: DataFrame, extra: Sequence[str] = (EXTRA_ZONE,)) -> DataFrame:
    """The dimension's zones plus zones it does not list, to reach the empty cases."""
    spark = zones.sparkSession
    more = spark.createDataFrame([(z,) for z in extra], "zone string")
    return zones.select("zone").unionByName(more).distinct()


def threshold_grid(zone_list: DataFrame, thresholds: Sequence[float] = GRID_THRESHOLDS) -> DataFrame:
    return zone_list.select("zone", F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))
                            .alias("min_confidence"))


def bins_grid(params: DataFrame, bins: Sequence[int] = GRID_BINS) -> DataFrame:
    return params.select("*", F.explode(F.array(*[F.lit(int(b)) for b in bins])).alias("bins"))


def zone_pairs(zone_list: DataFrame, thresholds: Sequence[float] = GRID_THRESHOLDS) -> DataFrame:
    """Every ordered pair of distinct zones at each threshold, from a bounded zone list."""
    listed = bounded_broadcast(zone_list.agg(F.collect_set("zone").alias("zs")))
    a = listed.select(F.explode("zs").alias("zone_a"), "zs")
    pairs = a.select("zone_a", F.explode("zs").alias("zone_b")).where(F.col("zone_a") != F.col("zone_b"))
    return pairs.select("zone_a", "zone_b", F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))
                        .alias("min_confidence"))


def zone_report(features: DataFrame, zones: DataFrame,
                thresholds: Sequence[float] = REPORT_THRESHOLDS) -> DataFrame:
    """Q1-Q3 for every zone of the dimension or the features, at each threshold, in one pass."""
    stats, seen = fixed_threshold_stats(features, thresholds)
    zone_list = zones.select("zone").unionByName(seen).distinct()
    params = threshold_grid(zone_list, thresholds)
    s = with_zone_area(_finish_stats(params, stats), zones)
    return s.select("zone", "min_confidence", "feature_count", "avg_area", "total_area",
                    density(F.col("feature_count"), F.col("zone_area")).alias("density"))


def zone_density_ranking(features: DataFrame, zones: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Listed zones by density at one threshold; equal densities share a rank."""
    d = zone_density(features, threshold_grid(zones.select("zone"), [min_confidence]), zones)
    w = Window.orderBy(F.desc("density"))
    return d.select("zone", "density", F.rank().over(w).cast("int").alias("density_rank"))


def features_with_zone_area(features: DataFrame, zones: DataFrame) -> DataFrame:
    return with_zone_area(features, zones).select("feature_id", "zone", "area", "confidence", "zone_area")


def match_features(features: DataFrame, params: DataFrame) -> DataFrame:
    """Every (parameter, matching feature row) pair for the distinct parameters."""
    p = bounded_broadcast(params.where(F.col("zone").isNotNull() & F.col("min_confidence").isNotNull())
                          .select(F.col("zone").alias("p_zone"), "min_confidence").distinct())
    f = features.where(valid_confidence())
    j = f.join(p, (f["zone"] == p["p_zone"]) & (f["confidence"] >= p["min_confidence"]))
    return j.select("zone", "min_confidence", "feature_id", "area", "confidence")


# -- feature validation -------------------------------------------------------------

def feature_problems(features: DataFrame) -> DataFrame:
    """Each row with the sorted list of rules it breaks (empty when valid)."""
    c, a = F.col("confidence"), F.col("area")
    checks = [
        F.when(F.col("zone").isNull(), F.lit("zone_null")),
        F.when(a.isNull(), F.lit("area_null")),
        F.when(a <= 0, F.lit("area_not_positive")),
        F.when(c.isNull(), F.lit("confidence_null")),
        F.when(F.isnan(c), F.lit("confidence_nan")),
        F.when(~F.isnan(c) & ((c < 0) | (c > 1)), F.lit("confidence_out_of_range")),
    ]
    return features.withColumn("reasons", F.array_sort(F.array_compact(F.array(*checks))))


def validate_features(features: DataFrame) -> DataFrame:
    """Rows no zone query can use correctly, with the rules they break."""
    return feature_problems(features).where(F.size("reasons") > 0)


def split_features(features: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Write rule-breaking rows to a quarantine table and the rest to a clean table."""
    checked = feature_problems(features)
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
