"""Physical plan properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from bookflow import jobs
from bookflow.plans.build import ModelSet
from conftest import sf_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.001")


def test_country_lookup_is_broadcast(spark, data):
    assert "BroadcastHashJoin LeftOuter" in plan_text(ModelSet.from_dir(spark, data).clean_users)


def test_top_k_per_group_limits_before_shuffle(spark, data):
    assert "WindowGroupLimit" in plan_text(jobs.top_books_by_country(spark, data))


def test_range_read_prunes_partitions(spark, data):
    text = plan_text(jobs.books_by_year_range(spark, data))
    assert "PartitionFilters: [release_year_range" in text and "IN (1980,1990)" in text
    assert "GreaterThanOrEqual(release_year,1980)" in text


def test_scans_read_only_needed_columns(spark, data):
    text = plan_text(jobs.late_update_report(spark, data))
    assert "ReadSchema: struct<changed_at:timestamp,received_at:timestamp>" in text


@pytest.mark.parametrize("name", ["clean_books", "clean_users", "mart_final_book_analytics", "mart_top_authors"])
def test_no_python_in_model_plans(spark, data, name):
    text = plan_text(ModelSet.from_dir(spark, data).model(name))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("name", ["quality_report", "user_rating_bias", "country_age_cube", "isbn_validity_report",
                                  "top_books_by_country", "merge_rating_updates"])
def test_no_python_in_job_plans(spark, data, name):
    text = plan_text(getattr(jobs, name)(spark, data))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_key_audit_needs_no_hash_table_of_keys(spark, data):
    text = plan_text(jobs.duplicate_audit(spark, data))
    # Aggregates only count; distinct keys would be copied per counted key and held as grouping keys.
    assert "Expand" not in text and "Keys [1]" not in text and "Window" in text


@pytest.mark.parametrize("name", ["mart_book_analytics", "mart_book_geography"])
def test_books_join_last(spark, data, name):
    plan = ModelSet.from_dir(spark, data).model(name)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "isbn" in joins[0] and "user_id" not in joins[0]
