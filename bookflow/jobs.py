"""Runnable jobs: each takes ``(spark, data_dir)`` and returns the job's result DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. The load time comes from the
session setting ``spark.bookflow.asOf`` (see ``bookflow.config``). Jobs that store outputs write
below ``spark.bookflow.store.dir`` (default: Spark's warehouse folder).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.config import resolve_as_of, table_path
from bookflow.plans import analytics, anonymous, audits, cleaning, erasure, matching, pipeline, rechecks, refresh, reports, updates
from bookflow.plans.build import ModelSet
from bookflow.sources.raw import read_table
from bookflow.sources.sinks import read_latest, save_table, write_table
from bookflow.streaming import feeds


# Session setting: when "true", report and analytics jobs read the tables stored by the
# last refresh instead of recomputing the models from the raw exports.
READ_STORED_CONF = "spark.bookflow.readStored"


def _models(spark: SparkSession, data_dir: str) -> ModelSet:
    return ModelSet.from_dir(spark, data_dir)


def _inputs(spark: SparkSession, data_dir: str) -> ModelSet:
    """Models for jobs that only read them: stored outputs when the session asks for them."""
    if spark.conf.get(READ_STORED_CONF, "false").lower() == "true":
        return pipeline.stored_models(spark, data_dir)
    return _models(spark, data_dir)


# ---- cleaning --------------------------------------------------------------------------

def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names and aliases mapped to canonical countries."""
    return _models(spark, data_dir).country_lookup


def _clean_and_store(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    m = _models(spark, data_dir)
    for dataset, source, clean in pipeline.cleaning_steps(m.raw, m.as_of):
        if dataset == name:
            pipeline.store_cleaned(spark, name, source, clean, _out_dir(spark), shifted=(name == "books"))
    return read_latest(spark, f"{_out_dir(spark)}/{name}")


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalogue (shifted rows repaired, titles and authors fixed, one row per
    ISBN), stored as Parquet replacing earlier output."""
    return _clean_and_store(spark, data_dir, "books")


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readers (parsed age, city, region and country, one row per user_id), stored
    as Parquet replacing earlier output."""
    return _clean_and_store(spark, data_dir, "users")


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ratings (one row per raw reader-ISBN pair with the least rating), stored as
    Parquet replacing earlier output."""
    return _clean_and_store(spark, data_dir, "ratings")


# ---- models ----------------------------------------------------------------------------

def stg_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged books: one row per trimmed ISBN, compact author initials, plausible year (a view)."""
    return _models(spark, data_dir).stg_books


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readers: plausible age only, location kept as full_location (a view)."""
    return _models(spark, data_dir).stg_users


def stg_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ratings: typed columns and trimmed ISBN, nothing dropped (a view)."""
    return _models(spark, data_dir).stg_ratings


def int_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books with canonical authors, years since release, age band and format (a view)."""
    return _models(spark, data_dir).int_books


def int_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers with an age group and a profile-completeness flag (a view)."""
    return _models(spark, data_dir).int_users


def int_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings of known books by known readers, with a sentiment band (a view)."""
    return _models(spark, data_dir).int_ratings


def dim_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``dim_books`` and store it as a table with its layout; returns the stored rows."""
    return pipeline.publish(spark, "dim_books", _models(spark, data_dir).dim_books)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``dim_users`` and store it as a table with its layout; returns the stored rows."""
    return pipeline.publish(spark, "dim_users", _models(spark, data_dir).dim_users)


def fct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``fct_ratings`` and store it as a table with its layout; returns the stored rows."""
    return pipeline.publish(spark, "fct_ratings", _models(spark, data_dir).fct_ratings)


def mart_book_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``mart_book_analytics`` and store it as a table with its layout; returns the stored rows."""
    return pipeline.publish(spark, "mart_book_analytics", _models(spark, data_dir).wide_to_store())


def mart_book_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``mart_book_geography`` and store it as a table with its layout; returns the stored rows."""
    return pipeline.publish(spark, "mart_book_geography", _models(spark, data_dir).mart_book_geography)


def mart_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author leaderboard and store it as a table; returns the stored rows, best
    mean first."""
    stored = pipeline.publish(spark, "mart_top_authors", _models(spark, data_dir).mart_top_authors)
    return stored.orderBy(F.col("avg_rating").desc(), F.col("author").asc_nulls_last())


def mart_final_book_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``mart_final_book_analytics`` and store it as a table with its layout; returns the stored rows."""
    return pipeline.publish(spark, "mart_final_book_analytics", _models(spark, data_dir).mart_final_book_analytics)


# ---- reports ---------------------------------------------------------------------------

def top_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-rated books overall (10 books, at least 10 ratings)."""
    return reports.top_rated_books(_inputs(spark, data_dir).mart_book_analytics)


def top_books_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-rated books per reader country (10 per country, at least 10 ratings there)."""
    return reports.top_books_by_country(_inputs(spark, data_dir).mart_book_analytics)


def top_books_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-rated books per reader age group (5 per group, at least 10 ratings there)."""
    return reports.top_books_by_age_group(_inputs(spark, data_dir).mart_book_analytics)


def author_leaders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top canonical authors per reader country (5 per country, at least 10 ratings)."""
    return reports.author_leaders_by_country(_inputs(spark, data_dir).mart_book_analytics)


def top_cities_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with the most explicit ratings per country (10 per country)."""
    return reports.top_cities_by_country(_inputs(spark, data_dir).mart_book_analytics)


def ratings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings, readers and mean rating per reader country."""
    return reports.ratings_by_country(_inputs(spark, data_dir).mart_book_analytics)


def ratings_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings, readers and mean rating per reader age group."""
    return reports.ratings_by_age_group(_inputs(spark, data_dir).mart_book_analytics)


def ratings_by_book_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings, books and mean rating per book age band."""
    return reports.ratings_by_book_age(_inputs(spark, data_dir).mart_book_analytics)


def ratings_by_book_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings, books and mean rating per book format."""
    return reports.ratings_by_book_format(_inputs(spark, data_dir).mart_book_analytics)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reader rating activity."""
    return reports.user_activity(_inputs(spark, data_dir).mart_book_analytics)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each explicit rating value."""
    return reports.rating_distribution(_inputs(spark, data_dir).mart_book_analytics)


def rating_distribution_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each rating value within each country."""
    return reports.rating_distribution_by_country(_inputs(spark, data_dir).mart_book_analytics)


def sentiment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sentiment band within each country."""
    return reports.sentiment_by_country(_inputs(spark, data_dir).mart_book_analytics)


def rating_pivot_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rating values 1..10 as columns, per country."""
    return reports.rating_pivot_by_country(_inputs(spark, data_dir).mart_book_analytics)


def user_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each reader rates above or below the books' means."""
    return reports.user_rating_bias(_inputs(spark, data_dir).mart_book_analytics)


def author_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: count, mean, spread, extremes and median."""
    return reports.author_rating_spread(_inputs(spark, data_dir).mart_book_analytics)


def country_age_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and means per country and age group with subtotals."""
    return reports.country_age_cube(_inputs(spark, data_dir).mart_book_analytics)


def release_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books and explicit ratings per release decade."""
    m = _inputs(spark, data_dir)
    return reports.release_decade_summary(m.dim_books, m.mart_book_analytics)


def publisher_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: catalogue size, ratings, mean and readers."""
    m = _inputs(spark, data_dir)
    return reports.publisher_stats(m.dim_books, m.mart_book_analytics)


def profile_completeness_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readers with a full profile per country."""
    return reports.profile_completeness_by_country(_inputs(spark, data_dir).dim_users)


def popularity_quality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books per popularity band and quality band."""
    return reports.popularity_quality_matrix(_inputs(spark, data_dir).mart_book_analytics)


def implicit_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of read-but-not-rated ratings per country."""
    return reports.implicit_share_by_country(_inputs(spark, data_dir).mart_book_geography)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ratings by whether their book and reader exist."""
    m = _inputs(spark, data_dir)
    return reports.orphan_ratings(m.stg_ratings, m.int_books, m.int_users)


def isbn_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged book and rating ISBNs classified as ISBN-10, ISBN-13 or invalid."""
    m = _inputs(spark, data_dir)
    return reports.isbn_validity_report(m.stg_books, m.stg_ratings)


def author_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of staged author names one letter apart, likely misspellings for the alias list."""
    return audits.author_near_matches(_inputs(spark, data_dir).stg_books)


def author_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author spellings that differ only in case, spacing or punctuation."""
    return reports.author_variant_groups(_inputs(spark, data_dir).stg_books)


def duplicate_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works listed under several ISBNs."""
    return reports.duplicate_works(_inputs(spark, data_dir).int_books)


def unused_author_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias rows that never fire."""
    m = _inputs(spark, data_dir)
    return reports.unused_author_aliases(m.raw.author_aliases, m.stg_books)


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location tokens the country lookup does not know, with readers per token."""
    return cleaning.unmatched_locations(_inputs(spark, data_dir).clean_users)


def conflicting_duplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader-book pairs rated more than once with different values."""
    return reports.conflicting_duplicate_ratings(read_table(spark, data_dir, "ratings_raw"))


# ---- audits ----------------------------------------------------------------------------

def shifted_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw book rows that look shifted, by two tests."""
    return audits.shifted_row_audit(read_table(spark, data_dir, "books_raw"))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct raw and trimmed keys per raw dataset."""
    return audits.duplicate_audit(read_table(spark, data_dir, "books_raw"), read_table(spark, data_dir, "users_raw"),
                                  read_table(spark, data_dir, "ratings_raw"))


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every raw column."""
    return audits.raw_null_profile(read_table(spark, data_dir, "books_raw"), read_table(spark, data_dir, "users_raw"),
                                   read_table(spark, data_dir, "ratings_raw"))


def books_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cleaned books by ISBN."""
    return audits.books_preview(_inputs(spark, data_dir).clean_books)


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating changes per arrival day, with late arrivals and the worst delay."""
    return audits.late_update_report(read_table(spark, data_dir, "rating_updates"))


# ---- runs that store outputs -----------------------------------------------------------

def _out_dir(spark: SparkSession) -> str:
    return table_path(spark, "cleaned")


def cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean books, users and ratings, replacing the cleaned Parquet datasets; row counts."""
    m = _models(spark, data_dir)
    return pipeline.cleaning_run(spark, m.raw, _out_dir(spark), m.as_of)


def load_cleaned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, then replace the typed tables books, users and ratings; stored row counts."""
    cleaning_run(spark, data_dir)
    return pipeline.load_cleaned_tables(spark, _out_dir(spark))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31 declared checks on the fully built models."""
    return pipeline.quality_report(_models(spark, data_dir))


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check the thirteen models from the raw tables, storing the mart layer."""
    rows, _ = pipeline.model_build(spark, _models(spark, data_dir))
    return rows


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, load, build and check everything from the raw tables."""
    m = _models(spark, data_dir)
    return pipeline.full_refresh_run(spark, m.raw, _out_dir(spark), m.as_of)


def csv_full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw tables as CSV exports, then clean, load, build and check everything from them."""
    m = _models(spark, data_dir)
    return pipeline.csv_full_refresh_run(spark, m.raw, table_path(spark, "exports"), _out_dir(spark), m.as_of)


def books_by_year_range(spark: SparkSession, data_dir: str, lo: int = 1980, hi: int = 2000) -> DataFrame:
    """Publish the book dimension, then read release years ``lo <= y < hi`` from its
    range-partitioned store."""
    pipeline.publish(spark, "dim_books", _models(spark, data_dir).dim_books)
    return pipeline.books_by_year_range(spark, "dim_books", lo, hi)


def land_raw_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw exports as CSV into the landing folder when it holds no files yet."""
    return pipeline.land_raw_if_empty(spark, _models(spark, data_dir).raw, table_path(spark, "landing"))


# ---- the rating change feed ------------------------------------------------------------

def invalid_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that cannot be applied, with the reason; stored as a quarantine table."""
    bad = updates.invalid_updates(read_table(spark, data_dir, "rating_updates"))
    write_table(bad, "rating_updates_quarantine")
    return spark.table("rating_updates_quarantine")


def update_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity of the rating change feed."""
    return updates.update_activity_by_month(read_table(spark, data_dir, "rating_updates"))


def merge_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned ratings into the stored table ``ratings_current``, then merge the
    change feed into it in place (invalid rows quarantined)."""
    m = _models(spark, data_dir)
    write_table(updates.ratings_as_merge_target(m.clean_ratings), "ratings_current")
    return updates.merge_into_table(spark, "ratings_current", m.raw.rating_updates, "rating_updates_quarantine")


def refresh_marts_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the rating fact, its dimensions and the final mart, then bring fact and mart up
    to date with the change feed from the changed ratings alone.

    To refresh tables that are stored already, call ``plans.refresh.apply_rating_updates``.
    """
    m = _models(spark, data_dir)
    for name in ("dim_books", "dim_users", "fct_ratings", "mart_final_book_analytics"):
        m = m.with_models(**{name: pipeline.publish(spark, name, m.model(name))})
    return refresh.apply_rating_updates(spark, m, m.raw.rating_updates)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating's versions over time, stored as the table ``rating_history``.

    Rows that ended lie together by their end, so a read as of a date skips those that ended before it.
    """
    m = _models(spark, data_dir)
    save_table(updates.rating_history(m.clean_ratings, m.raw.rating_updates), "rating_history",
               cluster_by=["valid_to"], spread_by=["user_id", "isbn"])
    return spark.table("rating_history")


def book_rating_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean of every book at each month's end, from the stored rating history."""
    return updates.book_rating_snapshots(rating_history(spark, data_dir), _models(spark, data_dir).raw.rating_updates)


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readers still changing ratings in the months after their first change."""
    return updates.reader_retention(_models(spark, data_dir).raw.rating_updates)


def recheck_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared checks before and after merging the change feed; only changed ratings are checked twice."""
    m = _models(spark, data_dir)
    return rechecks.recheck_after_updates(spark, m, m.raw.rating_updates)


# ---- matching beyond exact keys ----------------------------------------------------------

def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    write_table(df, name)
    return spark.table(name)


def canonical_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per author, stored as a table that the book models take as their alias list."""
    m = _inputs(spark, data_dir)
    return _stored(spark, "canonical_authors", matching.canonical_authors(m.stg_books, m.raw.author_aliases))


def relink_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating fact that keeps ratings whose ISBN is written differently from the catalogue's, stored."""
    m = _inputs(spark, data_dir)
    return _stored(spark, "fct_relinked_ratings", matching.relink_ratings(m.stg_ratings, m.int_books, m.int_users))


def mart_work_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating statistics per work with all its editions together, stored."""
    m = _inputs(spark, data_dir)
    return _stored(spark, "mart_work_analytics", matching.work_analytics(m.int_books, m.fct_ratings))


def infer_reader_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers' countries, inferred from others in the same region where the location names none."""
    return matching.infer_reader_countries(_inputs(spark, data_dir).int_users)


# ---- privacy ---------------------------------------------------------------------------

def anonymous_ratings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ratings as files for outside research; every reader shares place and age with nine others."""
    m = _inputs(spark, data_dir)
    return spark.read.parquet(anonymous.export_anonymous_ratings(m.fct_ratings, m.int_users, table_path(spark, "exports", "anonymous_ratings")))


def erase_readers(spark: SparkSession, data_dir: str, readers: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Build and store the tables, then erase readers from all of them; rows of each before and after.

    To erase readers from tables that are stored already, call ``plans.erasure.erase_readers``.
    """
    load_cleaned_tables(spark, data_dir)
    m = _models(spark, data_dir)
    stored = erasure.publish_tables(spark, ModelSet(m.raw, m.as_of, cleaned=pipeline.loaded_cleaned(spark)))
    return erasure.erase_readers(spark, m.raw, m.as_of, _out_dir(spark), readers, stored=stored)


# ---- streaming -------------------------------------------------------------------------

def stream_apply_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings maintained from the change feed read as a stream; invalid rows are
    quarantined."""
    feeds.quarantine_invalid_changes(spark, data_dir)
    return feeds.current_ratings(feeds.latest_changes(spark, data_dir).read(spark))


def stream_book_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-book explicit rating count and mean over the ratings kept current by the change stream."""
    changes = feeds.latest_changes(spark, data_dir, "book_changes")
    return feeds.book_totals(feeds.current_ratings(changes.read(spark)))


def stream_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings cleaned as they arrive as a stream."""
    return feeds.stamped(feeds.least_ratings(spark, data_dir).read(spark), resolve_as_of(spark))


def dedupe_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed without redelivered rows, read as a stream."""
    return feeds.distinct_changes(spark, data_dir).read(spark)


def hourly_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating changes per hour of change time, late arrivals included."""
    return feeds.hourly_rollup(feeds.hourly_key_counts(spark, data_dir).read(spark))


def watermarked_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly change counts without rows more than a day behind the latest change seen before."""
    return feeds.on_time_rollup(feeds.on_time_counts(spark, data_dir).read(spark))


# ---- analytics -------------------------------------------------------------------------

def approx_readers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and an approximate distinct-reader count per country."""
    return analytics.approx_readers_by_country(_inputs(spark, data_dir).mart_book_analytics)


def approx_rating_quantiles_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles per author with at least 10 ratings."""
    return analytics.approx_rating_quantiles_by_author(_inputs(spark, data_dir).mart_book_analytics)


def heavy_hitter_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books holding at least 1% of all staged rating rows."""
    return analytics.heavy_hitter_books(_inputs(spark, data_dir).stg_ratings)


def sampled_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating value shares estimated from a 1% Bernoulli sample of the fact table."""
    return analytics.sampled_rating_distribution(_inputs(spark, data_dir).fct_ratings)


def reader_book_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of readers and books linked by explicit ratings."""
    return analytics.reader_book_components(_inputs(spark, data_dir).fct_ratings)


def author_alias_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author aliases resolved transitively, with conflicts and cycles flagged as NULL."""
    return analytics.author_alias_closure(read_table(spark, data_dir, "author_aliases"))


def rating_baseline_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean and regularised reader and book rating offsets."""
    return analytics.rating_baseline_biases(_inputs(spark, data_dir).fct_ratings)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings predicted by the bias model learned on the other ratings."""
    return analytics.predict_ratings(_inputs(spark, data_dir).fct_ratings)


def recommend_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unread catalogue books per reader, best predicted rating first."""
    m = _inputs(spark, data_dir)
    return analytics.recommend_books(m.fct_ratings, m.int_books)


def similar_books_by_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book pairs with strongly overlapping reader sets (MinHash estimate)."""
    return analytics.similar_books_by_readers(_inputs(spark, data_dir).fct_ratings)


def co_rated_book_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book pairs with at least ten common readers; the number is off by a fifth at most."""
    return analytics.co_rated_book_pairs_approx(_inputs(spark, data_dir).fct_ratings)


def co_rated_book_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book pairs with at least five common readers, counted exactly, and their similarity."""
    return analytics.co_rated_book_pairs(_inputs(spark, data_dir).fct_ratings)
