"""Column expressions for reading the feed's text leaves and clocks.

The API sends every leaf as text and changes shapes freely, so reading a value is always
"is this a well-formed numeral / date, and if so, what is it": never an exception, always
NULL for anything that is not. All expressions are built-in and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral after trimming: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def leaf_decimal(text: Column | str, precision: int = 4, scale: int = 1) -> Column:
    """A text leaf as ``decimal(precision, scale)``, rounded half up.

    NULL unless the trimmed text is a decimal numeral; NULL as well when the rounded value does
    not fit the type (``decimal(4,1)`` holds magnitudes below 1000).
    """
    t = F.trim(_c(text))
    rounded = F.round(t.try_cast(f"decimal(38,{max(scale, 10)})"), scale)
    return F.when(t.rlike(DECIMAL_NUMERAL), rounded.try_cast(f"decimal({precision},{scale})"))


def double_decimal(value: Column | str, precision: int = 4, scale: int = 1) -> Column:
    """A double as ``decimal(precision, scale)`` rounded half up; NULL when it does not fit."""
    return F.round(_c(value).try_cast("decimal(38,10)"), scale).try_cast(f"decimal({precision},{scale})")


def iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; NULL for any other text or an impossible date."""
    t = _c(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def midnight_ntz(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a zone-less timestamp at midnight (NULL when not a date)."""
    return iso_date(text).cast("timestamp_ntz")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """An instant formatted in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_c(ts), F.current_timezone()), pattern)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in seconds, as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)


def json_text(doc: Column | str, path: str) -> Column:
    """Text at a JSON path of a JSON text column (NULL if malformed or absent).

    For a single field this streams the text once without building a document value.
    """
    return F.get_json_object(_c(doc), path)


def variant_text(v: Column | str, path: str) -> Column:
    """Text at a path of a variant: a string leaf as is, other values as JSON text, NULL if absent."""
    return F.try_variant_get(_c(v), path, "string")


def variant_scalar_text(v: Column | str, path: str) -> Column:
    """Text at a path only when the value there is a scalar (NULL for arrays and objects)."""
    inner = F.try_variant_get(_c(v), path, "variant")
    kind = F.schema_of_variant(inner)
    return F.when(~kind.startswith("ARRAY") & ~kind.startswith("OBJECT"), F.try_variant_get(inner, "$", "string"))


def first_or_scalar_text(v: Column | str, field: str) -> Column:
    """Element 0 of an array field, or the field itself when it holds a scalar."""
    return F.coalesce(variant_text(v, f"$.{field}[0]"), variant_scalar_text(v, f"$.{field}"))


def hour_label(hour: Column | str) -> Column:
    """Clock label of an hour: 0, 6, 12 and 18 padded to two digits ('06:00'), others plain ('7:00')."""
    h = _c(hour)
    return F.when(h.isin(0, 6, 12, 18), F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":00"))).otherwise(
        F.concat(h.cast("string"), F.lit(":00")))
