"""Typed access to fields of a parsed JSON object (a VARIANT column).

``schema_of_variant`` tells an explicit JSON null ('VOID') from an absent key
(SQL NULL), and numbers keep their JSON form, so the checks below follow the
record validator's rules rather than a lenient cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# ISO-8601 date-time: date, 'T' (or space), time with optional seconds, fraction and offset.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
NO_SECONDS = r"^([^:]*:[0-9]{2})(?!:)"


def get(v: Column, name: str) -> Column:
    """The field as a VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(v: Column, name: str) -> Column:
    """The field's JSON type name ('BIGINT', 'STRING', 'VOID' for null, ...); NULL when absent."""
    return F.schema_of_variant(get(v, name))


def present(v: Column, name: str) -> Column:
    return kind(v, name).isNotNull()


def as_integer(v: Column, name: str) -> Column:
    """A 64-bit integer from a JSON integer, a number with zero fraction, or a
    string of an optionally signed decimal integer; NULL for anything else."""
    k = kind(v, name)
    x = get(v, name)
    as_long = F.try_variant_get(x, "$", "bigint")
    as_double = F.try_variant_get(x, "$", "double")
    text = F.try_variant_get(x, "$", "string")
    return (F.when(k.isin(*INTEGER_TYPES), as_long)
            .when(k.startswith("DECIMAL(") & k.endswith(",0)"), as_long)
            .when(k.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(9.2e18)),
                  as_double.cast("bigint"))
            .when((k == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint")))


def as_string(v: Column, name: str) -> Column:
    """The field when it is a JSON string; NULL otherwise."""
    return F.when(kind(v, name) == "STRING", F.try_variant_get(get(v, name), "$", "string"))


def is_string_or_null(v: Column, name: str) -> Column:
    """True when the field is a JSON string, an explicit null or absent."""
    k = kind(v, name)
    return k.isNull() | k.isin("STRING", "VOID")


def as_timestamp(v: Column, name: str) -> Column:
    """A UTC instant from an ISO-8601 date-time string (no offset means UTC)."""
    text = as_string(v, name)
    full = F.regexp_replace(F.upper(text), NO_SECONDS, "$1:00")
    return F.when(text.rlike(ISO_DATETIME), full.try_cast("timestamp"))
