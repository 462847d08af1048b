"""Compose the cleaning jobs and models of one run from its raw tables.

``ModelSet`` builds each model lazily and once; reading an attribute returns the model's
DataFrame. Little runs until an action, so a report that needs one mart plans only the
models it depends on; ``mart_final_book_analytics`` first stores the ratings and books that it reads more than once.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bookflow.config import checkpoint_root, resolve_as_of
from bookflow.plans import cleaning, models
from bookflow.sources.raw import RawTables, load_raw

MODEL_NAMES = (
    "stg_books", "stg_users", "stg_ratings", "int_books", "int_users", "int_ratings", "dim_books",
    "dim_users", "fct_ratings", "mart_book_analytics", "mart_book_geography", "mart_top_authors",
    "mart_final_book_analytics",
)
# Models each model reads, for build order and skipping.
MODEL_INPUTS: dict[str, tuple[str, ...]] = {
    "stg_books": (), "stg_users": (), "stg_ratings": (),
    "int_books": ("stg_books",), "int_users": ("stg_users",),
    "int_ratings": ("stg_ratings", "int_books", "int_users"),
    "dim_books": ("int_books",), "dim_users": ("int_users",), "fct_ratings": ("int_ratings",),
    "mart_book_analytics": ("fct_ratings", "dim_books", "dim_users"),
    "mart_book_geography": ("stg_ratings", "stg_books", "int_users"),
    "mart_top_authors": ("stg_ratings", "stg_books"),
    "mart_final_book_analytics": ("fct_ratings", "dim_books", "dim_users"),
}
# Models from which the wide table is joined when one of them is given.
WIDE_INPUTS = {"int_books", "int_users", "int_ratings", "dim_books", "dim_users", "fct_ratings"}


class ModelSet:
    """All cleaned datasets and models of one run.

    ``cleaned`` may supply already stored cleaned datasets (keys ``books``, ``users``,
    ``ratings``); otherwise they are computed from the raw tables.
    """

    def __init__(self, raw: RawTables, as_of: dt.datetime, cleaned: dict[str, DataFrame] | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.raw = raw
        self.as_of = as_of
        self._cleaned = dict(cleaned or {})
        self._overrides = dict(overrides or {})

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, as_of=None) -> "ModelSet":
        return cls(load_raw(spark, data_dir), resolve_as_of(spark, as_of))

    def with_models(self, **frames: DataFrame) -> "ModelSet":
        """A copy in which the named models are replaced by the given DataFrames."""
        return ModelSet(self.raw, self.as_of, self._cleaned, {**self._overrides, **frames})

    def _pick(self, name: str, build):
        return self._overrides[name] if name in self._overrides else build()

    # cleaning
    @cached_property
    def country_lookup(self) -> DataFrame:
        return cleaning.country_lookup(self.raw.countries, self.raw.country_aliases)

    @cached_property
    def clean_books(self) -> DataFrame:
        stored = self._cleaned.get("books")
        return stored if stored is not None else cleaning.clean_books(self.raw.books, self.as_of)

    @cached_property
    def clean_users(self) -> DataFrame:
        stored = self._cleaned.get("users")
        return stored if stored is not None else cleaning.clean_users(self.raw.users, self.country_lookup, self.as_of)

    @cached_property
    def clean_ratings(self) -> DataFrame:
        stored = self._cleaned.get("ratings")
        return stored if stored is not None else cleaning.clean_ratings(self.raw.ratings, self.as_of)

    # staging
    @cached_property
    def stg_books(self) -> DataFrame:
        return self._pick("stg_books", lambda: models.stg_books(self.clean_books, self.as_of))

    @cached_property
    def stg_users(self) -> DataFrame:
        return self._pick("stg_users", lambda: models.stg_users(self.clean_users))

    @cached_property
    def stg_ratings(self) -> DataFrame:
        return self._pick("stg_ratings", lambda: models.stg_ratings(self.clean_ratings))

    # intermediate
    @cached_property
    def int_books(self) -> DataFrame:
        return self._pick("int_books", lambda: models.int_books(self.stg_books, self.raw.author_aliases, self.as_of))

    @cached_property
    def int_users(self) -> DataFrame:
        return self._pick("int_users", lambda: models.int_users(self.stg_users))

    @cached_property
    def int_ratings(self) -> DataFrame:
        # Both book models hold the same ISBNs; the staged one needs no texts to tell them.
        books = self.int_books if "int_books" in self._overrides else self.stg_books
        return self._pick("int_ratings", lambda: models.int_ratings(self.stg_ratings, books, self.int_users))

    # marts
    @cached_property
    def dim_books(self) -> DataFrame:
        return self._pick("dim_books", lambda: models.dim_books(self.int_books))

    @cached_property
    def dim_users(self) -> DataFrame:
        return self._pick("dim_users", lambda: models.dim_users(self.int_users))

    @cached_property
    def fct_ratings(self) -> DataFrame:
        return self._pick("fct_ratings", lambda: models.fct_ratings(self.int_ratings))

    @cached_property
    def mart_book_analytics(self) -> DataFrame:
        return self._pick("mart_book_analytics", self._wide)

    @cached_property
    def mart_book_geography(self) -> DataFrame:
        return self._pick("mart_book_geography",
                          lambda: models.mart_book_geography(self.stg_ratings, self.stg_books, self.int_users))

    @cached_property
    def mart_top_authors(self) -> DataFrame:
        return self._pick("mart_top_authors", lambda: models.mart_top_authors(self.stg_ratings, self.stg_books))

    @cached_property
    def mart_final_book_analytics(self) -> DataFrame:
        return self._pick("mart_final_book_analytics", self._final)

    def wide_to_store(self) -> DataFrame:
        """``mart_book_analytics`` with the rows of a book together, which makes storing them cheaper."""
        return self._pick("mart_book_analytics", lambda: self._wide(ordered=True))

    def _wide(self, ordered: bool = False) -> DataFrame:
        if self._overrides.keys() & WIDE_INPUTS:
            return models.mart_book_analytics(self.fct_ratings, self.dim_books, self.dim_users)
        return models.mart_from_staged_ratings(self.stg_ratings, self.dim_books, self.dim_users, ordered)

    def _final(self) -> DataFrame:
        """The final mart from a given wide table or, if all is built here, from the ratings themselves.

        What is read more than once is written to the checkpoint folder, so it is computed once and
        holds no executor memory."""
        checkpoint_root(self.raw.ratings.sparkSession)
        if "mart_book_analytics" in self._overrides:
            return models.mart_final_book_analytics(self.mart_book_analytics)
        if self._overrides.keys() & WIDE_INPUTS:
            return models.mart_final_book_analytics(self._wide().checkpoint())
        rated = models.with_readers(models.explicit_ratings(self.stg_ratings), self.dim_users, ordered=True).checkpoint()
        return models.mart_final_from_rated(rated, models.rated_books(rated, self.dim_books).checkpoint())

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)
