"""Answering mixed zone requests (Q1-Q5) for a whole table or micro-batch at once.

Requests are reduced to their distinct parameter sets, each set is answered
once with the zone operators, and the answers are joined back to the request
rows in a single join.  Cost therefore grows with the number of distinct
questions, not with the number of requests, and hot queries cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.operators import zones as Z
from zonewise.operators.common import held

PARAM_COLS = ("op", "zone", "zone_a", "zone_b", "min_confidence", "bins")
RESULT_COLS = ("feature_count", "avg_area", "total_area", "density", "density_a", "density_b", "winner",
               "bins", "histogram")
ANSWERED_OPS = ("Q1", "Q2", "Q3", "Q4", "Q5")


def _param_columns():
    """Keep only the parameters each operation reads, so equal questions share a key."""
    op = F.col("op")
    single = op.isin("Q1", "Q2", "Q3", "Q5")
    return [
        F.col("op").alias("k_op"),
        F.when(single, F.col("zone")).alias("k_zone"),
        F.when(op == "Q4", F.col("zone_a")).alias("k_zone_a"),
        F.when(op == "Q4", F.col("zone_b")).alias("k_zone_b"),
        F.col("min_confidence").alias("k_conf"),
        F.when(op == "Q5", F.col("bins")).alias("k_bins"),
    ]


KEY_COLS = ("k_op", "k_zone", "k_zone_a", "k_zone_b", "k_conf", "k_bins")


def answer_params(params: DataFrame, features: DataFrame, zones: DataFrame) -> DataFrame:
    """Answers for distinct keyed parameter sets (columns k_op ... k_bins)."""
    params = held(params)
    stat_params = (params.where(F.col("k_op").isin("Q1", "Q2", "Q3", "Q5"))
                         .select(F.col("k_zone").alias("zone"), F.col("k_conf").alias("min_confidence"))
                   .unionByName(params.where(F.col("k_op") == "Q4")
                                .select(F.col("k_zone_a").alias("zone"), F.col("k_conf").alias("min_confidence")))
                   .unionByName(params.where(F.col("k_op") == "Q4")
                                .select(F.col("k_zone_b").alias("zone"), F.col("k_conf").alias("min_confidence")))
                   .distinct())
    stats = held(Z.with_zone_area(Z.zone_stats(features, stat_params), zones)
                 .withColumn("density", Z.density(F.col("feature_count"), F.col("zone_area"))))
    hist = Z.confidence_histogram(
        features, params.where(F.col("k_op") == "Q5").select(
            F.col("k_zone").alias("zone"), F.col("k_conf").alias("min_confidence"), F.col("k_bins").alias("bins")),
        stats=stats)

    s = stats.select(F.col("zone").alias("s_zone"), F.col("min_confidence").alias("s_conf"),
                     "feature_count", "avg_area", "total_area", "density")
    sa = stats.select(F.col("zone").alias("a_zone"), F.col("min_confidence").alias("a_conf"),
                      F.col("density").alias("density_a"))
    sb = stats.select(F.col("zone").alias("b_zone"), F.col("min_confidence").alias("b_conf"),
                      F.col("density").alias("density_b"))
    h = hist.select(F.col("zone").alias("h_zone"), F.col("min_confidence").alias("h_conf"),
                    F.col("bins").alias("h_bins"), "histogram")
    op = F.col("k_op")
    j = (params
         .join(s, (F.col("k_zone") == F.col("s_zone")) & (F.col("k_conf") == F.col("s_conf")), "left")
         .join(sa, (F.col("k_zone_a") == F.col("a_zone")) & (F.col("k_conf") == F.col("a_conf")), "left")
         .join(sb, (F.col("k_zone_b") == F.col("b_zone")) & (F.col("k_conf") == F.col("b_conf")), "left")
         .join(h, (F.col("k_zone") == F.col("h_zone")) & (F.col("k_conf") == F.col("h_conf"))
               & (F.col("k_bins") == F.col("h_bins")), "left"))
    q4 = op == "Q4"
    zero_if_null = lambda c: F.coalesce(c, F.lit(0.0))  # a null zone matches nothing
    return j.select(
        "k_op", "k_zone", "k_zone_a", "k_zone_b", "k_conf", "k_bins",
        F.when(op == "Q1", F.coalesce(F.col("feature_count"), F.lit(0)).cast("long")).alias("feature_count"),
        F.when(op == "Q2", F.when(F.col("s_zone").isNull(), F.lit(0.0)).otherwise(F.col("avg_area")))
         .alias("avg_area"),
        F.when(op == "Q2", zero_if_null(F.col("total_area"))).alias("total_area"),
        F.when(op == "Q3", zero_if_null(F.col("density"))).alias("density"),
        F.when(q4, zero_if_null(F.col("density_a"))).alias("density_a"),
        F.when(q4, zero_if_null(F.col("density_b"))).alias("density_b"),
        F.when(q4, F.when(zero_if_null(F.col("density_a")) > zero_if_null(F.col("density_b")), F.col("k_zone_a"))
               .otherwise(F.col("k_zone_b"))).alias("winner"),
        F.when(op == "Q5", F.col("k_bins")).alias("bins"),
        F.when(op == "Q5", F.coalesce(F.col("histogram"),
                                      F.array().cast("array<struct<interval:string,frequency:bigint>>")))
         .alias("histogram"),
    )


def answer_requests(bound: DataFrame, features: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach the result columns to every bound request row.

    ``bound`` carries op, zone, zone_a, zone_b, min_confidence, bins and error
    (as ``requests.request_fields`` gives them).  Rows with an error or an
    operation other than Q1-Q5 get null results.
    """
    answerable = F.col("error").isNull() & F.col("op").isin(*ANSWERED_OPS)
    rows = bound.withColumn("_answerable", answerable).select("*", *_param_columns())
    keys = rows.where(F.col("_answerable")).select(*KEY_COLS).distinct()
    answers = answer_params(keys, features, zones)
    answers = answers.select(*[F.col(c).alias("ans_" + c) for c in KEY_COLS], *RESULT_COLS)
    cond = F.col("_answerable")
    for c in KEY_COLS:
        cond = cond & F.col(c).eqNullSafe(F.col("ans_" + c))
    out = rows.drop("bins").join(answers, cond, "left")
    return out.drop(*KEY_COLS, *["ans_" + c for c in KEY_COLS], "_answerable")
