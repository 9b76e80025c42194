"""SQL expressions for extracting URL components."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def host(url: Column) -> Column:
    """Extract the host, between the first ``://`` and ``/``, ``?`` or ``#``, with A-Z lowercased.

    Like the other components, it is empty if the URL is null or has no ``://``.
    """
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def query(url: Column) -> Column:
    """Extract the query string, between the ``?`` after the path and ``#``."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))
