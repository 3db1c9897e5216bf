"""Column expressions for parsing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``. Empty if there is none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host, since they do not identify a different site."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(?::\d*+)?\z", "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
