"""Normalisation and code lookups for country and supplier names."""

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch.functions.columns import ColumnOrName, as_column
from kilowatch.profile import COUNTRY_CODES


def recode(text: ColumnOrName, codes: Mapping[str, str]) -> Column:
    """Look up the code for ``text`` in a small mapping, or return null if there is no exact match."""
    code_map = F.create_map(*[F.lit(item) for pair in codes.items() for item in pair])
    return F.try_element_at(code_map, as_column(text))


def country_code(name: ColumnOrName) -> Column:
    """Return the ISO code for a country name, or null unless case, spacing and spelling match exactly."""
    return recode(name, COUNTRY_CODES)


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the characters that Unicode decomposes into an ASCII letter plus accents, and their base letters."""
    base_chars = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0]
        for code_point in range(0x80, 0x2200)
    }
    accent_map = {
        char: base
        for char, base in base_chars.items()
        if base.isascii() and base.isalnum()
    }
    return "".join(accent_map), "".join(accent_map.values())


def strip_accents(text: ColumnOrName) -> Column:
    """Remove accents, handling both precomposed characters and combining marks."""
    return F.regexp_replace(F.translate(text, *_build_accent_mapping()), r"\p{M}", "")


def normalize_name(name: ColumnOrName) -> Column:
    """Normalise a name to upper-case ASCII letters and digits."""
    return F.upper(F.regexp_replace(strip_accents(name), "[^A-Za-z0-9]", ""))
