"""Extract URL components. Any string is accepted, since crawled URLs are often malformed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName

# An optional scheme and user, the host, an optional port, and the path up to a query or fragment.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"


def host_of(url: ColumnOrName) -> Column:
    """Return the lowercased host, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(""))


def path_of(url: ColumnOrName) -> Column:
    """Return the path without the query string, fragment or trailing slashes."""
    return F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2), F.lit("/"))


def section_of(url: ColumnOrName) -> Column:
    """Return the first directory in the path, or an empty string for a top-level page."""
    return F.regexp_extract(path_of(url), r"^/([^/]*)/", 1)
