"""URL parsing for list matching and voting. Malformed URLs are parsed on a best-effort basis."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme and userinfo, followed by the host (group 1), port and path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/\\?#]*@)?"
    r"(\[[^\]]*+\]|[^/\\?#:\s]*+)[^/\\?#]*+([^?#]*+)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without userinfo, port or surrounding dots, or null if missing."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def extract_path_segments(url: Column) -> Column:
    """Return the non-empty path segments, excluding the query string and fragment."""
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2)), r"[/\\]"), ""
    )
