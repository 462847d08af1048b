"""End-to-end runs: counts, stored layouts, skipping, and identical results on re-runs."""

import os

import pytest

from bookflow import jobs
from bookflow.config import store_root
from bookflow.plans import pipeline
from bookflow.plans.build import MODEL_INPUTS, MODEL_NAMES, ModelSet
from bookflow.sources.sinks import latest_version, parquet_sink, read_latest
from conftest import assert_same_rows, sf_dir, spark_rows

DATA = "sf0.001"


@pytest.fixture(scope="module")
def models(spark):
    return ModelSet.from_dir(spark, sf_dir(DATA))


def test_cleaning_run_counts(spark, models):
    rows = {r.dataset: r for r in jobs.cleaning_run(spark, sf_dir(DATA)).collect()}
    assert rows["books"].rows_read == models.raw.books.count()
    assert rows["books"].rows_written == models.clean_books.count()
    assert rows["users"].rows_written == models.clean_users.count()
    assert rows["ratings"].rows_written == models.clean_ratings.count()
    for r in rows.values():
        assert r.duplicates_dropped == r.rows_read - r.rows_written
    assert rows["users"].shifted_rows == rows["ratings"].shifted_rows == 0
    audit = jobs.shifted_row_audit(spark, sf_dir(DATA)).first()
    assert rows["books"].shifted_rows == audit.shifted_rows


def test_loaded_tables_are_typed_and_partitioned(spark, models):
    counts = {r.table_name: r.row_count for r in jobs.load_cleaned_tables(spark, sf_dir(DATA)).collect()}
    assert counts == {"books": models.clean_books.count(), "users": models.clean_users.count(),
                      "ratings": models.clean_ratings.count()}
    books = spark.table("books")
    assert books.columns == models.clean_books.columns and spark.table("users").columns == models.clean_users.columns
    assert dict(books.dtypes)["year"] == "bigint"
    assert dict(spark.table("users").dtypes)["age_anomaly"] == "bigint"
    assert dict(spark.table("ratings").dtypes)["book_rating"] == "bigint"
    folders = os.listdir(latest_version(spark, f"{store_root(spark)}/tables/books_by_range").replace("file:", ""))
    assert any(f.startswith("year_range=") for f in folders)


def _descendants_of(failed: set) -> set:
    out = set()
    for name in MODEL_NAMES:
        stack = list(MODEL_INPUTS[name])
        while stack:
            parent = stack.pop()
            if parent in failed:
                out.add(name)
            stack.extend(MODEL_INPUTS[parent])
    return out


def test_model_build_skips_descendants_of_error_failures(spark, models):
    report = pipeline.quality_report(models).collect()
    failed = {r.model for r in report if r.severity == "error" and r.failures > 0}
    rows = {r.model: r for r in jobs.model_build(spark, sf_dir(DATA)).collect()}
    skipped = _descendants_of(failed)
    for name in MODEL_NAMES:
        if name in skipped:
            assert rows[name].status == "skipped" and rows[name].row_count is None
        else:
            assert rows[name].status == "built"
            assert rows[name].row_count == models.model(name).count()
            expected = sum(1 for r in report if r.model == name and r.severity == "error" and r.failures > 0)
            assert rows[name].error_failures == expected


def test_full_refresh_is_reproducible(spark):
    first = sorted(map(tuple, jobs.full_refresh_run(spark, sf_dir(DATA)).collect()), key=str)
    stored = {t: spark.table(t).collect() for t in ("dim_books", "dim_users", "books", "users", "ratings")}
    second = sorted(map(tuple, jobs.full_refresh_run(spark, sf_dir(DATA)).collect()), key=str)
    assert first == second
    for t, rows in stored.items():
        again = spark.table(t)
        assert again.count() == len(rows)
        assert again.exceptAll(spark.createDataFrame(rows, again.schema)).count() == 0


def test_tables_of_skipped_models_are_retired(spark):
    path = f"{store_root(spark)}/tables/fct_ratings"
    jobs.fct_ratings(spark, sf_dir(DATA))
    assert latest_version(spark, path)
    rows = {r.model: r.status for r in jobs.full_refresh_run(spark, sf_dir(DATA)).collect()}
    assert rows["fct_ratings"] == "skipped"
    assert latest_version(spark, path) is None and not spark.catalog.tableExists("fct_ratings")
    jobs.fct_ratings(spark, sf_dir(DATA))
    assert latest_version(spark, path)


def test_refresh_from_csv_matches_the_refresh_from_tables(spark):
    expected = spark_rows(jobs.full_refresh_run(spark, sf_dir(DATA)))
    assert_same_rows(spark_rows(jobs.csv_full_refresh_run(spark, sf_dir(DATA))), expected)


def test_csv_exports_keep_odd_values(spark, tmp_path):
    from bookflow.sources.raw import csv_scan
    from bookflow.sources.sinks import export_csv

    # Made-up values with everything that CSV treats specially.
    values = ["  outer spaces  ", 'a "quoted" word', '"', "back\\slash\\", '\\"', "a,b", "two\nlines", "two\r\nlines", "\r", "#x", None]
    rows = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "id bigint, a string, b string")
    back = csv_scan(spark, export_csv(rows, f"{tmp_path}/export"), rows.schema, line_sep="\n")
    assert sorted(map(tuple, back.collect())) == [(i, v, v) for i, v in enumerate(values)]
    empty = export_csv(spark.createDataFrame([(1, "")], "id bigint, a string"), f"{tmp_path}/empty")
    assert csv_scan(spark, empty, "id bigint, a string").collect()[0].a is None


def test_reports_can_read_the_stored_refresh(spark):
    jobs.full_refresh_run(spark, sf_dir(DATA))
    # The refresh skips marts downstream of failing checks; publish the wide mart as a build would.
    jobs.mart_book_analytics(spark, sf_dir(DATA))
    lazy = spark_rows(jobs.top_books_by_country(spark, sf_dir(DATA)))
    spark.conf.set(jobs.READ_STORED_CONF, "true")
    try:
        stored = spark_rows(jobs.top_books_by_country(spark, sf_dir(DATA)))
    finally:
        spark.conf.unset(jobs.READ_STORED_CONF)
    assert_same_rows(stored, lazy)


def test_seed_scan_reads_a_curated_csv(spark, tmp_path, models):
    from bookflow.sources.raw import seed_scan

    aliases = models.raw.author_aliases
    path = str(tmp_path / "aliases")
    (aliases.coalesce(1).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = seed_scan(spark, path)
    assert back.exceptAll(aliases).count() == 0 and aliases.exceptAll(back).count() == 0


def test_published_dimension_is_clustered_within_files(spark):
    import glob

    import pyarrow.parquet as pq

    jobs.dim_books(spark, sf_dir("sf0.01"))
    root = latest_version(spark, f"{store_root(spark)}/tables/dim_books").replace("file:", "")
    folders = [f for f in os.listdir(root) if f.startswith("release_year_range=")]
    assert "release_year_range=__HIVE_DEFAULT_PARTITION__" in folders
    files = glob.glob(os.path.join(root, "release_year_range=*", "*.parquet"))
    assert files
    for f in files:
        t = pq.ParquetFile(f).read(columns=["author", "book_age_category"]).to_pylist()
        keys = [(r["author"] is not None, r["author"] or "", r["book_age_category"] is not None,
                 r["book_age_category"] or "") for r in t]
        assert keys == sorted(keys), f


def test_readers_keep_their_version_while_it_is_replaced(spark, tmp_path):
    path = f"{tmp_path}/data"
    parquet_sink(spark.range(3), path)
    before = read_latest(spark, path)
    parquet_sink(spark.range(5), path)
    (tmp_path / "data" / "version-99999999999999999999-unfinished").mkdir()
    assert (before.count(), read_latest(spark, path).count()) == (3, 5)
