"""Plain SQL statements of what the cleaning jobs, models and reports return.

Each ``<name>.sql`` file is one SELECT over the raw tables or over other statements named
by their file names. ``statement(name)`` inlines everything a statement reads as common
table expressions, giving one self-contained query over the raw tables. The statements
use a portable SQL dialect (run here with DuckDB) and serve as an independent
specification the Spark jobs are tested against.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache
from pathlib import Path

from bookflow.config import PINNED_AS_OF

_DIR = Path(__file__).parent

# Statements each statement reads (raw tables are not listed).
DEPENDS: dict[str, tuple[str, ...]] = {
    "country_lookup": (),
    "clean_books": (),
    "clean_users": ("country_lookup",),
    "clean_ratings": (),
    "stg_books": ("clean_books",),
    "stg_users": ("clean_users",),
    "stg_ratings": ("clean_ratings",),
    "int_books": ("stg_books",),
    "int_users": ("stg_users",),
    "int_ratings": ("stg_ratings", "int_books", "int_users"),
    "dim_books": ("int_books",),
    "dim_users": ("int_users",),
    "fct_ratings": ("int_ratings",),
    "mart_book_analytics": ("fct_ratings", "dim_books", "dim_users"),
    "mart_book_geography": ("stg_ratings", "stg_books", "int_users"),
    "mart_top_authors": ("stg_ratings", "stg_books"),
    "mart_final_book_analytics": ("mart_book_analytics",),
    # reports over the marts
    "top_rated_books": ("mart_book_analytics",),
    "top_books_by_country": ("mart_book_analytics",),
    "top_books_by_age_group": ("mart_book_analytics",),
    "author_leaders_by_country": ("mart_book_analytics",),
    "top_cities_by_country": ("mart_book_analytics",),
    "ratings_by_country": ("mart_book_analytics",),
    "ratings_by_age_group": ("mart_book_analytics",),
    "ratings_by_book_age": ("mart_book_analytics",),
    "ratings_by_book_format": ("mart_book_analytics",),
    "user_activity": ("mart_book_analytics",),
    "rating_distribution": ("mart_book_analytics",),
    "rating_distribution_by_country": ("mart_book_analytics",),
    "sentiment_by_country": ("mart_book_analytics",),
    "rating_pivot_by_country": ("mart_book_analytics",),
    "release_decade_summary": ("dim_books", "mart_book_analytics"),
    "publisher_stats": ("dim_books", "mart_book_analytics"),
    "profile_completeness_by_country": ("dim_users",),
    "popularity_quality_matrix": ("mart_final_book_analytics",),
    "implicit_share_by_country": ("mart_book_geography",),
    "user_rating_bias": ("mart_book_analytics",),
    "author_rating_spread": ("mart_book_analytics",),
    "country_age_cube": ("mart_book_analytics",),
    "orphan_ratings": ("stg_ratings", "int_books", "int_users"),
    "isbn_validity_report": ("stg_books", "stg_ratings"),
    "author_variant_groups": ("stg_books",),
    "duplicate_works": ("int_books",),
    "unused_author_aliases": ("stg_books",),
    "unmatched_locations": ("clean_users",),
    # audits of the raw tables
    "conflicting_duplicate_ratings": (),
    "shifted_row_audit": (),
    "duplicate_audit": (),
    "raw_null_profile": (),
    "books_preview": ("clean_books",),
    "late_update_report": (),
    "books_by_year_range": ("dim_books",),
    "cleaning_run": ("clean_books", "clean_users", "clean_ratings"),
    "load_cleaned_tables": ("clean_books", "clean_users", "clean_ratings"),
    "model_build": ("quality_report", "stg_books", "stg_users", "stg_ratings", "int_books", "int_users",
                    "int_ratings", "dim_books", "dim_users", "fct_ratings", "mart_book_analytics",
                    "mart_book_geography", "mart_top_authors", "mart_final_book_analytics"),
    "full_refresh_run": ("model_build",),
    # the rating change feed
    "keyed_updates": (),
    "update_winners": ("keyed_updates",),
    "invalid_rating_updates": ("keyed_updates",),
    "merge_rating_updates": ("clean_ratings", "update_winners"),
    "rating_history": ("clean_ratings", "keyed_updates"),
    "book_rating_snapshots": ("rating_history", "keyed_updates"),
    "reader_retention": (),
    "co_rated_book_pairs": ("fct_ratings",),
    "infer_reader_countries": ("int_users",),
    "mart_work_analytics": ("int_books", "fct_ratings"),
    "relink_ratings": ("stg_ratings", "int_books", "int_users"),
    "quality_after_updates": ("quality_report",),
    "staged_merged_ratings": ("merge_rating_updates",),
    "refresh_marts_after_updates": ("mart_final_book_analytics",),
    "stream_apply_rating_updates": ("update_winners",),
    "stream_book_rating_totals": ("stream_apply_rating_updates",),
    "stream_clean_ratings": ("clean_ratings",),
    "dedupe_update_feed": (),
    "hourly_update_counts": ("keyed_updates",),
    "update_activity_by_month": ("keyed_updates",),
    "quality_report": ("stg_books", "stg_users", "stg_ratings", "int_books", "int_users", "int_ratings",
                       "dim_books", "dim_users", "fct_ratings", "mart_book_analytics"),
}


# Statements computed with some of their inputs replaced by other statements.
SUBSTITUTES: dict[str, dict[str, str]] = {
    "refresh_marts_after_updates": {"stg_ratings": "staged_merged_ratings"},
    "quality_after_updates": {"stg_ratings": "staged_merged_ratings"},
}


@lru_cache(maxsize=None)
def _body(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def register(name: str, depends: tuple[str, ...]) -> None:
    """Declare the statements a further ``<name>.sql`` file reads."""
    DEPENDS[name] = depends


def _order(name: str, seen: list[tuple[str, str]], subs: dict[str, str]) -> list[tuple[str, str]]:
    """(CTE name, statement file) pairs in dependency order."""
    source = subs.get(name, name)
    for dep in DEPENDS.get(source, ()):
        _order(dep, seen, subs)
    if all(n != name for n, _ in seen):
        seen.append((name, source))
    return seen


def statement(name: str, as_of: dt.datetime = PINNED_AS_OF) -> str:
    """One query computing ``name`` from the raw tables, for the given load time."""
    chain = _order(name, [], SUBSTITUTES.get(name, {}))
    ctes = [f"{cte} AS (\n{_body(src)}\n)" for cte, src in chain[:-1]]
    body = _body(name)
    sql = body if not ctes else "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n) AS {name}_result"
    stamp = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return sql.replace("{as_of}", stamp).replace("{year}", str(as_of.astimezone(dt.timezone.utc).year))
