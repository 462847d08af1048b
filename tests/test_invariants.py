"""Invariants: marts keep one row per fact row, and results do not depend on how the input
is partitioned or ordered."""

from bookflow.plans.build import ModelSet
from bookflow.sources.raw import RawTables, load_raw
from conftest import assert_same_rows, sf_dir, spark_rows


def test_fact_and_wide_marts_have_equal_rows(spark):
    m = ModelSet.from_dir(spark, sf_dir("sf0.01"))
    n = m.fct_ratings.count()
    assert m.mart_book_analytics.count() == n
    assert m.mart_final_book_analytics.count() == n


def test_results_do_not_depend_on_input_partitioning(spark):
    base = ModelSet.from_dir(spark, sf_dir("odd"))
    raw = load_raw(spark, sf_dir("odd"))
    shuffled = RawTables(**{k: getattr(raw, k).repartition(7).sortWithinPartitions(
        getattr(raw, k).columns[-1]) for k in raw.__dataclass_fields__})
    other = ModelSet(shuffled, base.as_of)
    for name in ("clean_books", "clean_users", "clean_ratings", "stg_books", "int_books", "mart_top_authors"):
        assert_same_rows(spark_rows(other.model(name)), spark_rows(base.model(name)))
