"""Work that a job does once, or on narrow rows, however often its result is used (all rows are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bookflow.plans import analytics as A
from bookflow.plans import models
from bookflow.plans.anonymous import export_anonymous_ratings
from bookflow.plans.build import ModelSet
from bookflow.plans.pipeline import model_build
from bookflow.plans.rechecks import recheck_after_updates
from bookflow.sources.raw import RAW_SCHEMAS, RawTables

AS_OF = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)


@pytest.fixture()
def model_set(spark):
    books = [(f"{i:010d}", f"Title {i}", "Ann Other" if i % 2 else "Ines Vale", "1999", "Gull Press", "s", "m", "l") for i in range(4)]
    users = [(u, "harbour, coast, usa", "30") for u in range(3)] + [(None, "harbour, coast, usa", "30")]
    ratings = [(u, f"{i:010d}", ((u or 0) + i) % 4) for u in (0, 1, 2, 7, None) for i in range(6)] + [(1, None, 5)]
    # One alias with two names gives its books two rows.
    aliases = [("Ann Other", "Ann O."), ("Ann Other", "A. Other")]
    rows = {"books_raw": books, "users_raw": users, "ratings_raw": ratings, "rating_updates": [], "author_aliases": aliases,
            "countries": [("USA",)], "country_aliases": [("u.s.a.", "USA")]}
    return ModelSet(RawTables(*[spark.createDataFrame(rows[name], schema) for name, schema in RAW_SCHEMAS.items()]), AS_OF)


def test_mart_reads_each_parent_once(model_set):
    wide = model_set.mart_book_analytics
    plain = models.mart_book_analytics(model_set.fct_ratings, model_set.dim_books, model_set.dim_users)
    assert wide.columns == plain.columns
    assert sorted(map(str, wide.collect())) == sorted(map(str, plain.collect())) and wide.count() > 0
    assert "LeftSemi" not in wide._jdf.queryExecution().optimizedPlan().toString()


def test_final_mart_keeps_ratings_without_the_texts_of_their_books(model_set):
    plan = model_set.mart_final_book_analytics._jdf.queryExecution().optimizedPlan().toString()
    kept = [line for line in plan.splitlines() if "LogicalRDD" in line and "user_id" in line]
    assert kept and not any("title" in line for line in kept)


def test_final_mart_from_ratings_equals_the_one_from_the_wide_table(model_set):
    users = model_set.dim_users.withColumn("country", F.when(F.col("user_id") != 1, F.col("country")))
    books = model_set.dim_books.withColumn("author", F.when(F.col("isbn") != "0000000002", F.col("author")))
    wide = models.mart_final_book_analytics(models.mart_from_staged_ratings(model_set.stg_ratings, books, users))
    rated = models.with_readers(models.explicit_ratings(model_set.stg_ratings), users)
    got = models.mart_final_from_rated(rated, models.rated_books(rated, books))
    assert got.schema.simpleString() == wide.schema.simpleString()
    rows = sorted(map(str, got.collect()))
    assert rows == sorted(map(str, wide.collect())) and any("country=None" in r for r in rows) and any("author=None" in r for r in rows)


def test_offsets_of_several_regularisations_equal_single_fits(spark):
    ratings = spark.createDataFrame([(u, f"b{(u * 7 + j * 3) % 11}", 1 + (u * j) % 10) for u in range(20) for j in range(5)],
                                    "user_id bigint, isbn string, book_rating bigint")
    regs = (10.0, 100.0, None)
    mu, users, books = A._fit(ratings, 10.0, regs)
    for j, reg in enumerate(regs):
        alone = A.fit_biases(ratings, 10.0, reg_user=reg)
        assert alone[0] == mu
        for together, single, key, name in ((users, alone[1], "user_id", "b_u"), (books, alone[2], "isbn", "b_i")):
            got, want = ({r[key]: r[c] for r in df.collect()} for df, c in ((together, f"{name}{j}"), (single, name)))
            assert got == pytest.approx(want, abs=1e-4)


def test_export_builds_the_fact_once(spark, tmp_path):
    built = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(isbn):
        built.add(1)
        return isbn

    fct = spark.range(60).select((F.col("id") % 20).alias("user_id"), counted.asNondeterministic()(F.col("id").cast("string")).alias("isbn"),
                                 F.lit(5).cast("bigint").alias("book_rating"))
    users = spark.range(20).select(F.col("id").alias("user_id"), *[F.lit("x").alias(c) for c in ("country", "region", "city", "age_group")])
    path = export_anonymous_ratings(fct, users, str(tmp_path / "export"))
    assert spark.read.parquet(path).count() == 60 and built.value == 60


def test_pairs_of_books_are_kept_without_their_isbns(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(A, "_checkpoint", lambda df: kept.append(df.columns) or df.checkpoint())
    fct = spark.createDataFrame([(u, isbn) for u in range(6) for isbn in ("b", "a", f"own{u}")], "user_id bigint, isbn string")
    assert [tuple(r) for r in A.co_rated_book_pairs(fct).collect()] == [("a", "b", 6, 1.0)]
    assert any("common" in columns for columns in kept) and not any("isbn_a" in columns for columns in kept)


def test_rating_pairs_are_dealt_out_before_they_are_grouped(model_set):
    plan = model_set.clean_ratings._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_rating_pairs_are_sorted_not_held_in_a_hash_table(model_set):
    plan = model_set.clean_ratings._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_checks_before_and_after_updates_build_the_ratings_once(spark, model_set):
    built = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(isbn):
        built.add(1)
        return isbn

    rows = model_set.stg_ratings.count()
    ratings = model_set.stg_ratings.withColumn("isbn", counted.asNondeterministic()("isbn"))
    report = recheck_after_updates(spark, model_set.with_models(stg_ratings=ratings), model_set.raw.rating_updates)
    assert report.count() == 31 and built.value == rows


def test_model_build_computes_staged_books_once(spark, model_set):
    built = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(isbn):
        built.add(1)
        return isbn

    rows = model_set.stg_books.count()
    books = model_set.stg_books.withColumn("isbn", counted.asNondeterministic()("isbn"))
    report, _ = model_build(spark, model_set.with_models(stg_books=books), "once_")
    assert report.count() == 13 and built.value == rows


@pytest.mark.parametrize("k", [1, 3])
def test_first_unread_ranks_are_those_missing(spark, k):
    read = {1: [1, 2, 5], 2: [4, 4, 9], 3: [None], 4: [2, None, 3], 5: [1, 2, 3, 3]}
    rows = spark.createDataFrame([(u, g) for u, ranks in read.items() for g in ranks], "user_id bigint, grank bigint")
    want = [(u, g, i + 1) for u, ranks in read.items() for i, g in enumerate([g for g in range(1, 20) if g not in ranks][:k])]
    assert sorted(map(tuple, A._first_unread(rows, k).select("user_id", "grank", "rank").collect())) == want
