"""Text column functions: URL parts by plain text rules and hashed surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for NULL fields in surrogate keys, so NULL and '' hash differently.
SURROGATE_NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def url_host(url: Column | str) -> Column:
    """Host of a URL: drops the ``android-app://``, ``http://`` and ``https://`` markers (wherever
    they occur, case-sensitively), then keeps the text before the first '/' and then before
    the first '?'. A port stays."""
    stripped = F.replace(F.replace(F.replace(_c(url), F.lit("android-app://"), F.lit("")), F.lit("http://"), F.lit("")),
                         F.lit("https://"), F.lit(""))
    return F.split_part(F.split_part(stripped, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column | str) -> Column:
    """Path of a URL without its leading slash or query; a fragment stays.

    What follows the first '/' after the scheme, up to a '?'. Without a '/', a URL with a query has an empty path, and
    any other text is returned whole.
    """
    bare = F.regexp_replace(_c(url), "https?://", "")
    return F.when(bare.contains("/"), F.regexp_extract(bare, "/([^?]*)", 1)).when(bare.contains("?"), "").otherwise(bare)


def url_parameter(url: Column | str, name: str) -> Column:
    """Text after the first ``name=`` up to the next ``name=`` and then the first '&'.

    Plain substring matching (``id`` also matches ``caller_uid=``) and no decoding; an empty or
    absent value is NULL.
    """
    after = F.split_part(_c(url), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))


def surrogate_key(fields: Sequence[Column | str], null_token: str | None = SURROGATE_NULL_TOKEN) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-'; NULL fields become ``null_token``
    (or '' when ``null_token`` is None)."""
    token = F.lit(null_token if null_token is not None else "")
    parts = [F.coalesce(_c(f).cast("string"), token) for f in fields]
    return F.md5(F.concat_ws("-", *parts))
