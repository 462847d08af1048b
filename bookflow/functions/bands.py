"""Ordered banding of numeric columns into labelled categories (first match wins)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def band(col: Column, rules: Sequence[tuple[str, float, str]], default: str,
         null_label: str | None = None) -> Column:
    """First matching ``(op, threshold, label)`` rule gives the label, else ``default``.

    ``op`` is one of ``<``, ``<=``, ``>=``, ``>``. A NULL input gives ``null_label`` when set,
    otherwise falls through every rule to ``default``.
    """
    ops = {"<": col.__lt__, "<=": col.__le__, ">=": col.__ge__, ">": col.__gt__}
    expr = None
    if null_label is not None:
        expr = F.when(col.isNull(), F.lit(null_label))
    for op, threshold, label in rules:
        cond = ops[op](threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# Book age bands on years since release.
BOOK_AGE_RULES = (
    ("<=", 2, "New Release (0-2 yrs)"),
    ("<=", 10, "Contemporary (3-10 yrs)"),
    ("<=", 30, "Modern (11-30 yrs)"),
    ("<=", 100, "Vintage (31-100 yrs)"),
)
BOOK_AGE_DEFAULT = "Antique/Classic (>100 yrs)"
BOOK_AGE_LABELS = (UNKNOWN, *[r[2] for r in BOOK_AGE_RULES], BOOK_AGE_DEFAULT)

# Reader life-stage bands on age.
AGE_GROUP_RULES = (
    ("<", 13, "Child (0-12)"),
    ("<", 20, "Teen (13-19)"),
    ("<", 40, "Young Adult (20-39)"),
    ("<", 60, "Adult (40-59)"),
)
AGE_GROUP_DEFAULT = "Senior (60+)"
AGE_GROUP_LABELS = (UNKNOWN, *[r[2] for r in AGE_GROUP_RULES], AGE_GROUP_DEFAULT)

# Sentiment bands on an explicit rating; values above 10 fall into the top band.
SENTIMENT_RULES = (
    ("<=", 3, "Low (1-3)"),
    ("<=", 6, "Medium (4-6)"),
    ("<=", 8, "High (7-8)"),
)
SENTIMENT_DEFAULT = "Excellent (9-10)"
SENTIMENT_LABELS = (*[r[2] for r in SENTIMENT_RULES], SENTIMENT_DEFAULT)

# Popularity bands on a book's global rating count.
POPULARITY_RULES = ((">=", 100, "Popular"), (">=", 20, "Moderate"))
POPULARITY_DEFAULT = "Niche"

# Quality bands on a book's unrounded global mean rating.
AVG_RATING_RULES = ((">=", 8, "Excellent"), (">=", 6, "Good"), (">=", 4, "Average"))
AVG_RATING_DEFAULT = "Low Rated"


def book_age_category(years: Column) -> Column:
    return band(years, BOOK_AGE_RULES, BOOK_AGE_DEFAULT, null_label=UNKNOWN)


def age_group(age: Column) -> Column:
    return band(age, AGE_GROUP_RULES, AGE_GROUP_DEFAULT, null_label=UNKNOWN)


def rating_sentiment(rating: Column) -> Column:
    return band(rating, SENTIMENT_RULES, SENTIMENT_DEFAULT)


def popularity_category(count: Column) -> Column:
    return band(count, POPULARITY_RULES, POPULARITY_DEFAULT)


def avg_rating_category(avg: Column) -> Column:
    return band(avg, AVG_RATING_RULES, AVG_RATING_DEFAULT)


# Title keywords that mark a book's format.
COLLECTION_WORDS = ("anthology", "collection")
SERIES_PATTERN = "(^|[^A-Za-z0-9_])((volume|book|part)([^A-Za-z0-9_]|$)|vol\\.[A-Za-z0-9_])"
EDITION_WORD = "edition"


def book_format(title: Column) -> Column:
    """First-match keyword classifier on the lower-cased title."""
    t = F.lower(title)
    is_collection = F.lit(False)
    for word in COLLECTION_WORDS:
        is_collection = is_collection | t.contains(word)
    return (
        F.when(is_collection, F.lit("Collection/Anthology"))
        .when(t.rlike(SERIES_PATTERN), F.lit("Series/Volume"))
        .when(t.contains(EDITION_WORD), F.lit("Special Edition"))
        .otherwise(F.lit("Standard Format"))
    )


def profile_complete(age: Column, country: Column, city: Column, sentinel: str = UNKNOWN) -> Column:
    """True when age is present and neither country nor city is the sentinel; never NULL."""
    return F.coalesce(age.isNotNull() & (country != sentinel) & (city != sentinel), F.lit(False))
