"""Type-aware reads of JSON payloads.

Payloads are parsed once into Spark's VARIANT type with ``try_parse_json``
(unreadable text gives null), and each field is read according to its JSON
type: a quoted number is text, ``1.0`` is not an integer, an explicit ``null``
is different from an absent field.  Everything stays inside the JVM.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _path(field: str) -> str:
    return "$" + "".join(f"['{p}']" for p in field.split("."))


def allow_repeated_names(spark) -> None:
    """Let an object repeat a member name; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; null for null or unreadable text.

    The parser stops after the first value and ignores what follows.  A text is
    one value and nothing else if it can stand as the only element of an array.
    Only a text with a closing bracket could end that array early; it must also
    be able to stand as the member of an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), _col(text), F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    whole = F.when(F.contains(_col(text), F.lit("]")), named.isNotNull()).otherwise(True)
    return F.when(alone & whole, F.try_variant_get(listed, "$[0]", "variant"))


_observations = itertools.count()


def with_parsed(df, text: str, out: str = "v", label: str = "messages"):
    """Add VARIANT column ``out`` parsed from ``text``, and observe how many
    messages were read and how many did not parse (``df.observe`` metrics).

    The observation also fixes the parse in place: Spark does not push later
    filters on decoded fields below it, so each payload is parsed once, after
    any spreading of the scan, instead of once more inside a pushed filter.
    """
    parsed = df.withColumn(out, parse(F.col(text)))
    return observed(parsed, label, F.count(F.lit(1)).alias("messages"),
                    F.count_if(F.col(out).isNull()).alias("unreadable"))


def observed(df, label: str, *metrics: Column):
    """``df`` with named ``observe`` metrics under a fresh name.

    Besides reporting the metrics, the observation is a fence: filters above it
    are not pushed into the projections below, so a large derived column is
    computed once instead of being copied into every predicate that reads it.
    """
    return df.observe(f"{label}_{next(_observations)}", *metrics)


def sub(v: Column, field: str) -> Column:
    """The field as a VARIANT: SQL null when absent, a variant null when JSON null."""
    return F.try_variant_get(v, _path(field), "variant")


def kind(v: Column, field: str | None = None) -> Column:
    """The JSON type of the value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; SQL null when absent."""
    return F.schema_of_variant(v if field is None else sub(v, field))


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object; false for anything else.
    (Only an object casts to a struct; the empty struct reads no field.)"""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_nonempty_object(v: Column) -> Column:
    return is_object(v) & (kind(v) != F.lit("OBJECT<>"))


def present(v: Column, field: str) -> Column:
    return sub(v, field).isNotNull()


def is_number_kind(k: Column) -> Column:
    return k.isin(*NUMBER_KINDS) | F.startswith(k, F.lit("DECIMAL"))


def text(v: Column, field: str, k: Column | None = None) -> Column:
    """The field when it is a JSON string, exactly as written; else null.
    ``k`` may carry the field's precomputed ``kind``."""
    k = kind(v, field) if k is None else k
    return F.when(k == "STRING", F.try_variant_get(v, _path(field), "string"))


def number(v: Column, field: str, k: Column | None = None) -> Column:
    """The field as a double when it is a JSON number; else null."""
    k = kind(v, field) if k is None else k
    return F.when(is_number_kind(k), F.try_variant_get(v, _path(field), "double"))


def integer(v: Column, field: str, k: Column | None = None) -> Column:
    """The field as an int when it is a JSON integer; else null."""
    k = kind(v, field) if k is None else k
    return F.when(k == "BIGINT", F.try_variant_get(v, _path(field), "int"))


def with_kinds(df, v: str, fields, prefix: str = "_k_"):
    """Add one column per field holding its JSON type, so later reads reuse it
    instead of re-deriving it (keeps generated code small)."""
    return df.withColumns({prefix + f.replace(".", "_"): kind(F.col(v), f) for f in fields})


def json_text(v: Column, field: str) -> Column:
    """The field re-encoded as JSON text; null when absent or JSON null."""
    s = sub(v, field)
    return F.when(kind(v, field) != "VOID", F.to_json(s))


def numeric_text(s: Column) -> Column:
    """A double from text the way Python's ``float()`` reads it; null otherwise."""
    t = F.lower(F.trim(s))
    plain = F.regexp_like(t, F.lit(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?$"))
    special = F.regexp_like(t, F.lit(r"^[+-]?(nan|inf|infinity)$"))
    neg = F.startswith(t, F.lit("-"))
    return (F.when(plain, t.try_cast("double"))
             .when(special & F.contains(t, F.lit("nan")), F.lit(float("nan")))
             .when(special & neg, F.lit(float("-inf")))
             .when(special, F.lit(float("inf"))))


def number_or_numeric_text(v: Column, field: str, k: Column | None = None) -> Column:
    """A JSON number, or text that reads as one; null for anything else."""
    k = kind(v, field) if k is None else k
    return (F.when(is_number_kind(k), F.try_variant_get(v, _path(field), "double"))
             .when(k == "STRING", numeric_text(F.try_variant_get(v, _path(field), "string"))))
