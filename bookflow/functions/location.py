"""Parsing of free-text reader locations (``city, region, country``) into display labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that carry no place information and display as "Unknown".
NOISE_TOKENS: tuple[str, ...] = ("", "n/a", "null", "none", "unknown")
# Place abbreviations displayed in upper case.
ACRONYMS: tuple[str, ...] = ("ny", "nyc", "la", "dc", "sf", "usa", "uk", "uae", "eu")
UNKNOWN = "Unknown"


def clean_token(col: Column) -> Column:
    """Delete commas, double quotes and backslashes, lower-case, trim spaces."""
    return F.trim(F.lower(F.translate(col, ',"\\', "")))


def display_label(cleaned: Column, noise: Sequence[str] = NOISE_TOKENS,
                  acronyms: Sequence[str] = ACRONYMS) -> Column:
    """Label for an already cleaned token: noise gives ``Unknown``, acronyms go upper-case,
    anything else has each space-separated word capitalised."""
    return (
        F.when(cleaned.isNull() | cleaned.isin(*noise), F.lit(UNKNOWN))
        .when(cleaned.isin(*acronyms), F.upper(cleaned))
        .otherwise(F.initcap(cleaned))
    )


def place_tokens(location: Column) -> Column:
    """The cleaned parts of a location between its commas; empty parts count."""
    return F.transform(F.split(location, r",\s*", -1), clean_token)


def country_token(tokens: Column) -> Column:
    """The last part, which names the country if any does."""
    return F.get(tokens, F.size(tokens) - 1)


def region_label(tokens: Column) -> Column:
    """Label of the part before the country; ``Unknown`` where there is none."""
    return display_label(F.get(tokens, F.size(tokens) - 2))


def city_label(tokens: Column) -> Column:
    """Label of the first part, or of the second after a street, which has a number."""
    street = (F.size(tokens) >= 3) & F.get(tokens, F.lit(0)).rlike("[0-9]")
    return display_label(F.get(tokens, F.when(street, 1).otherwise(0)))
