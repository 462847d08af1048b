"""Every cleaning job and model equals its plain-SQL statement, on regular and odd data."""

import pytest

from bookflow.plans import sql as checks_sql
from bookflow.plans.build import ModelSet
from conftest import assert_same_rows, duck_rows, sf_dir, spark_rows

MODELS = [
    "country_lookup", "clean_books", "clean_users", "clean_ratings", "stg_books", "stg_users",
    "stg_ratings", "int_books", "int_users", "int_ratings", "dim_books", "dim_users", "fct_ratings",
    "mart_book_analytics", "mart_book_geography", "mart_top_authors", "mart_final_book_analytics",
]


@pytest.fixture(scope="module")
def model_sets(spark):
    return {sf: ModelSet.from_dir(spark, sf_dir(sf)) for sf in ("sf0.01", "odd")}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", MODELS)
def test_model_matches_sql(model_sets, duck_factory, sf, name):
    got = spark_rows(model_sets[sf].model(name))
    expected = duck_rows(duck_factory(sf), checks_sql.statement(name))
    assert_same_rows(got, expected)


def test_top_authors_order(model_sets):
    rows = model_sets["sf0.01"].mart_top_authors.collect()
    keys = [(-r.avg_rating, r.author is None, r.author or "") for r in rows]
    assert keys == sorted(keys)
