"""Cleaning and model rules on hand-written edge rows (all rows are made up for the test)."""

import datetime as dt

import pytest

from bookflow.plans import cleaning, models
from bookflow.sources.raw import BOOKS_RAW_SCHEMA, USERS_RAW_SCHEMA

AS_OF = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)


def _book(isbn, title, author, year, publisher="Gull Press"):
    return (isbn, title, author, year, publisher, f"s{isbn}", f"m{isbn}", f"l{isbn}")


BOOKS = [
    _book("0000000001", "Salt &amp; Stone/Ash", "a.b.marsh", "2024"),
    _book("0000000002", 'Harbour Lights\\";Ines Vale"', "1999", "Gull Press", "s-shifted"),
    _book("0000000003", "No Delimiter", "1984", "Gull Press"),
    _book("0000000004", "CafÃ© Anthology", None, "0"),
    _book("0000000005", "Tides Vol. 2", "mary-ann McCoy", "2999"),
    _book("0000000006", "Tides Vol.2", "J. K. Rowling", "1200"),
    _book("0000000007", "Notebook, 2nd Edition", "jrr tolkien", "1925"),
    _book("0000000008", None, "Ines Vale", "n.d."),
    _book("0000000009", "Repeat", "x", "2000"),
    _book("0000000009", "Repeat", "x", "2000"),
    _book(" 0000000009", "Padded", "x", "2000"),
]


@pytest.fixture(scope="module")
def books(spark):
    raw = spark.createDataFrame(BOOKS, BOOKS_RAW_SCHEMA)
    clean = cleaning.clean_books(raw, AS_OF)
    stg = models.stg_books(clean, AS_OF)
    aliases = spark.createDataFrame([("Jrr Tolkien", "J.R.R. Tolkien")], "raw_author string, canonical_author string")
    intb = models.int_books(stg, aliases, AS_OF)
    return ({r.isbn: r for r in clean.collect()}, {r.isbn: r for r in stg.collect()},
            {r.isbn: r for r in intb.collect()})


def test_title_and_author_cleaning(books):
    clean, stg, intb = books
    assert clean["0000000001"].title == "Salt & Stone, Ash"
    assert clean["0000000001"].author == "A. B. Marsh"
    assert stg["0000000001"].author == "A.B.Marsh"
    assert intb["0000000001"].book_age_category == "New Release (0-2 yrs)"


def test_shifted_row_is_repaired(books):
    clean, _, _ = books
    row = clean["0000000002"]
    assert (row.title, row.author, row.year, row.publisher) == ("Harbour Lights", 'Ines Vale"', 1999, "Gull Press")
    assert row.image_url_large == "m0000000002"
    no_delim = clean["0000000003"]
    assert (no_delim.title, no_delim.author, no_delim.year) == ("No Delimiter", None, 1984)


def test_encoding_year_and_format(books):
    clean, stg, intb = books
    assert clean["0000000004"].title == "Café Anthology"
    assert clean["0000000004"].year is None
    assert intb["0000000004"].book_age_category == "Unknown"
    assert intb["0000000004"].book_format == "Collection/Anthology"
    assert clean["0000000005"].author == "Mary-ann Mccoy"
    assert stg["0000000005"].author == "Mary-Ann Mccoy"
    assert clean["0000000005"].year is None
    assert intb["0000000005"].book_format == "Standard Format"
    assert stg["0000000006"].author == "J.K.Rowling"
    assert clean["0000000006"].year == 1200 and stg["0000000006"].release_year is None
    assert intb["0000000006"].book_format == "Series/Volume"
    assert intb["0000000007"].author == "J.R.R. Tolkien"
    assert intb["0000000007"].book_age_category == "Antique/Classic (>100 yrs)"
    assert intb["0000000007"].book_format == "Special Edition"
    assert clean["0000000008"].year is None and intb["0000000008"].book_format == "Standard Format"


def test_duplicates(books):
    clean, stg, _ = books
    assert "0000000009" in clean and " 0000000009" in clean
    assert set(k for k in stg if k.endswith("9")) == {"0000000009"}
    assert stg["0000000009"].title == "Padded"


USERS = [
    (0, "portland, oregon, usa", "34.0", ("Portland", "Oregon", "USA", 34, 0, "Young Adult (20-39)", True)),
    (1, "nyc, ny, u.s.a.", "12.9", ("NYC", "NY", "USA", 12, 0, "Child (0-12)", True)),
    (2, "12 elm st, leeds, yorkshire, england", "100", ("Leeds", "Yorkshire", "UK", 100, 0, "Senior (60+)", True)),
    (3, "12 elm st, lyon, france", "101", ("Lyon", "Lyon", "France", 101, 1, "Unknown", False)),
    (4, "porto, portugal", "4", ("Porto", "Porto", "Portugal", 4, 1, "Unknown", False)),
    (5, "canada", None, ("Canada", "Unknown", "Canada", None, 0, "Unknown", False)),
    (6, "n/a, n/a, atlantis", "abc", ("Unknown", "Unknown", "Unknown", None, 0, "Unknown", False)),
    (7, "austin, tx,", "5", ("Austin", "Tx", "Unknown", 5, 0, "Child (0-12)", False)),
    (8, None, "13", ("Unknown", "Unknown", "Unknown", 13, 0, "Teen (13-19)", False)),
]


def test_user_edge_rows(spark):
    raw = spark.createDataFrame([u[:3] for u in USERS], USERS_RAW_SCHEMA)
    countries = spark.createDataFrame([("USA",), ("France",), ("Portugal",), ("Canada",), ("UK",)], "country_name string")
    aliases = spark.createDataFrame([("u.s.a.", "USA"), ("england", "UK")], "alias string, country string")
    lookup = cleaning.country_lookup(countries, aliases)
    clean = cleaning.clean_users(raw, lookup, AS_OF)
    intu = {r.user_id: r for r in models.int_users(models.stg_users(clean)).collect()}
    got = {r.user_id: r for r in clean.collect()}
    for uid, _, _, (city, region, country, age, anomaly, group, full) in USERS:
        row = got[uid]
        assert (row.city, row.region, row.country, row.age, row.age_anomaly) == (city, region, country, age, anomaly), uid
        assert (intu[uid].age_group, intu[uid].is_full_profile) == (group, full), uid


@pytest.mark.parametrize("rating,label", [(1, "Low (1-3)"), (3, "Low (1-3)"), (4, "Medium (4-6)"), (6, "Medium (4-6)"),
                                          (7, "High (7-8)"), (8, "High (7-8)"), (9, "Excellent (9-10)"),
                                          (11, "Excellent (9-10)")])
def test_sentiment_boundaries(spark, rating, label):
    from pyspark.sql import functions as F

    from bookflow.functions.bands import rating_sentiment

    assert spark.range(1).select(rating_sentiment(F.lit(rating))).first()[0] == label


@pytest.mark.parametrize("count,avg,pop,quality", [(19, 3.99, "Niche", "Low Rated"), (20, 4.0, "Moderate", "Average"),
                                                   (99, 6.0, "Moderate", "Good"), (100, 8.0, "Popular", "Excellent")])
def test_popularity_and_quality_boundaries(spark, count, avg, pop, quality):
    from pyspark.sql import functions as F

    from bookflow.functions.bands import avg_rating_category, popularity_category

    row = spark.range(1).select(popularity_category(F.lit(count)), avg_rating_category(F.lit(avg))).first()
    assert (row[0], row[1]) == (pop, quality)


def test_half_up_mean(spark):
    from pyspark.sql import functions as F

    from bookflow.functions.casts import round_half_up_mean

    assert spark.range(1).select(round_half_up_mean(F.lit(323), F.lit(40))).first()[0] == 8.08


def test_landed_csv_round_trip(spark, tmp_path):
    from bookflow.sources.raw import CSV_NULL, csv_scan
    from bookflow.sources.sinks import land_if_empty

    raw = spark.createDataFrame(BOOKS, BOOKS_RAW_SCHEMA)
    landed, n = land_if_empty(spark, {"books": raw}, str(tmp_path / "landing"))
    assert landed and n == len(BOOKS)
    back = csv_scan(spark, str(tmp_path / "landing" / "books"), BOOKS_RAW_SCHEMA, null_value=CSV_NULL)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
    assert land_if_empty(spark, {"books": raw}, str(tmp_path / "landing")) == (False, 0)


@pytest.mark.parametrize("table", ["books_raw", "users_raw", "ratings_raw"])
def test_raw_tables_round_trip_through_landed_csv(spark, tmp_path, table):
    from conftest import sf_dir

    from bookflow.sources.raw import CSV_NULL, RAW_SCHEMAS, csv_scan, read_table
    from bookflow.sources.sinks import land_if_empty

    raw = read_table(spark, sf_dir("odd"), table)
    landed, n = land_if_empty(spark, {table: raw}, str(tmp_path / "landing"))
    assert landed and n == raw.count()
    back = csv_scan(spark, str(tmp_path / "landing" / table), RAW_SCHEMAS[table], null_value=CSV_NULL)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
