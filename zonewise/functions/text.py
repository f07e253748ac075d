"""Text forms of values, as the cache service's Python code prints them.

Cache keys and histogram labels are built by Python string formatting, so a
double must print in Python's shortest round-trip form (``0.5``, ``1.0``,
``1e-05``, ``1e+16``) rather than Java's (``1.0E-5``, ``1.0E7``).  The
conversion starts from Spark's own double-to-text cast (the same shortest
digits) and only moves the decimal point and rewrites the exponent.

The expression references its input several times, so callers should pass a
plain column rather than a large expression; ``with_python_texts`` stages the
work in separate projections for that reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.functions import json_fields as J


def python_float_text(x: Column) -> Column:
    """Python's ``repr`` of a double: Java's text where both print plainly, the
    plain decimal digits from 1e-4 up to 1e16, else the exponent form."""
    j = x.cast("string")
    plain = F.regexp_replace(F.regexp_replace(x.try_cast("decimal(38,22)").cast("string"), "0+$", ""),
                             r"\.$", ".0")
    sci = F.regexp_replace(F.regexp_replace(F.regexp_replace(j, r"\.0E", "E"), r"E(-?)([0-9])$", "E$10$2"),
                           r"E([0-9])", "E+$1")
    return (F.when(F.isnan(x), F.lit("nan"))
             .when(x == float("inf"), F.lit("inf"))
             .when(x == float("-inf"), F.lit("-inf"))
             .when(~F.contains(j, F.lit("E")), j)
             .when((F.abs(x) >= 1e-4) & (F.abs(x) < 1e16), plain)
             .otherwise(F.lower(sci)))


def with_python_texts(df: DataFrame, v: str, spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add, for each ``(out, field, absent)``, how Python's f-string prints the
    JSON field of VARIANT column ``v``: text as is, integers as integers, other
    numbers in shortest form, ``True``/``False``, ``None`` for null, and
    ``absent`` when the field is missing."""
    vc = F.col(v)
    staged = df.withColumns({f"_k_{o}": J.kind(vc, f) for o, f, _ in spec})
    staged = staged.withColumns({f"_j_{o}": F.when(J.is_number_kind(F.col(f"_k_{o}")),
                                                   J.number(vc, f)) for o, f, _ in spec})
    outs = {}
    for o, f, absent in spec:
        k = F.col(f"_k_{o}")
        path = "$" + "".join(f"['{p}']" for p in f.split("."))
        outs[o] = (F.when(k.isNull(), F.lit(absent))
                    .when(k == "STRING", F.try_variant_get(vc, path, "string"))
                    .when(k == "BIGINT", F.try_variant_get(vc, path, "bigint").cast("string"))
                    .when(J.is_number_kind(k), python_float_text(F.col(f"_j_{o}")))
                    .when(k == "BOOLEAN", F.when(F.try_variant_get(vc, path, "boolean"), F.lit("True"))
                          .otherwise(F.lit("False")))
                    .when(k == "VOID", F.lit("None"))
                    .otherwise(F.to_json(J.sub(vc, f))))
    drop = [f"_k_{o}" for o, _, _ in spec] + [f"_j_{o}" for o, _, _ in spec]
    return staged.withColumns(outs).drop(*drop)
