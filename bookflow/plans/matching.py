"""Finding what belongs together where exact matching does not: authors, editions, ISBNs, countries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root
from bookflow.functions.text import trim_ascii_ws
from bookflow.operators.joins import spread_join
from bookflow.plans.models import explicit_ratings
from bookflow.plans.reports import isbn_class, name_key, title_key

UNKNOWN = "Unknown"


def alias_ends(aliases: DataFrame) -> DataFrame:
    """Where each name key of the alias list leads: ``(name_key, end_key)``.

    A key leads on while its aliases name exactly one other key. Keys whose way never ends, because
    it runs in a circle, stay where they are. Each pass doubles the distance covered, so a chain of
    n aliases takes about log2(n) passes.
    """
    checkpoint_root(aliases.sparkSession)
    edges = (aliases.select(name_key(F.col("raw_author")).alias("name_key"), name_key(F.col("canonical_author")).alias("target"))
             .where("name_key <> '' AND target <> ''"))
    keys = edges.select("name_key").unionByName(edges.select(F.col("target").alias("name_key"))).distinct()
    # The least and the greatest target agree where there is only one.
    only = edges.groupBy("name_key").agg(F.min("target").alias("low"), F.max("target").alias("high")).where("low = high AND low <> name_key")
    ways = keys.join(only, "name_key", "left").select(
        "name_key", F.coalesce("low", "name_key").alias("end_key"), F.col("low").isNull().alias("ended")).checkpoint()
    stops = ways.where("ended").select("name_key")
    for _ in range(math.ceil(math.log2(ways.count() + 1))):
        if ways.where("NOT ended").isEmpty():
            break
        further = ways.select(F.col("name_key").alias("end_key"), F.col("end_key").alias("next_key"), F.col("ended").alias("next_ended"))
        ways = ways.join(further, "end_key").select("name_key", F.col("next_key").alias("end_key"), F.col("next_ended").alias("ended")).checkpoint()
    return ways.join(stops.select(F.col("name_key").alias("stop")), F.col("end_key") == F.col("stop"), "left").select(
        "name_key", F.when(F.col("stop").isNotNull(), F.col("end_key")).otherwise(F.col("name_key")).alias("end_key"))


def canonical_authors(stg_books: DataFrame, aliases: DataFrame) -> DataFrame:
    """One name for every staged author, as an alias list: ``(raw_author, canonical_author)``.

    Names are compared by their letters in lower case, so aliases apply whatever the case,
    spaces and dots. The name is the alias list's own where it has one, else the spelling on most
    books. Authors without any letter keep their spelling.
    """
    spellings = (stg_books.where("author IS NOT NULL").groupBy("author").agg(F.count(F.lit(1)).alias("books"))
                 .withColumn("name_key", name_key(F.col("author"))))
    listed = (aliases.where((name_key(F.col("raw_author")) != "") & (name_key(F.col("canonical_author")) != ""))
              .groupBy(name_key(F.col("canonical_author")).alias("end_key"))
              .agg(trim_ascii_ws(F.min("canonical_author")).alias("listed")))
    usual = (spellings.groupBy(F.col("name_key").alias("end_key"))
             .agg(F.min(F.struct(-F.col("books"), "author"))["author"].alias("usual")))
    reached = (spellings.join(alias_ends(aliases), "name_key", "left")
               .select("author", "name_key", F.coalesce("end_key", "name_key").alias("end_key")))
    name = F.when(F.col("name_key") == "", F.col("author")).otherwise(F.coalesce("listed", "usual"))
    return (reached.join(listed, "end_key", "left").join(usual, "end_key", "left")
            .select(F.col("author").alias("raw_author"), name.alias("canonical_author")))


def plain_isbn(isbn: Column) -> Column:
    """An ISBN's letters and digits in upper case; a valid ISBN-13 starting 978 as its ISBN-10."""
    plain = F.upper(F.regexp_replace(isbn, "[^A-Za-z0-9]", ""))
    core = F.substring(plain, 4, 9)
    weighted = sum((F.substring(core, i + 1, 1).try_cast("int") * (10 - i) for i in range(9)), F.lit(0))
    check = F.pmod(-weighted, F.lit(11))
    short = F.concat(core, F.when(check == 10, "X").otherwise(check.cast("string")))
    return F.when(plain.startswith("978") & (isbn_class(plain) == "isbn13"), short).otherwise(plain)


def relink_ratings(stg_ratings: DataFrame, int_books: DataFrame, int_users: DataFrame) -> DataFrame:
    """Explicit ratings of known readers with their book, however the rating writes its ISBN.

    A rating belongs to the book with its very ISBN, else to the one with the same plain form (the
    least ISBN of several). Every distinct ISBN is looked up once, whatever its number of ratings.
    """
    rated = explicit_ratings(stg_ratings).select("user_id", F.col("isbn").alias("given_isbn"), "book_rating")
    books = int_books.select("isbn").where("isbn IS NOT NULL").distinct()
    by_form = books.groupBy(plain_isbn(F.col("isbn")).alias("plain")).agg(F.min("isbn").alias("alike")).where("plain <> ''")
    links = (rated.select("given_isbn").distinct().withColumn("plain", plain_isbn(F.col("given_isbn")))
             .join(books, F.col("given_isbn") == F.col("isbn"), "left").join(by_form, "plain", "left")
             .select("given_isbn", F.coalesce("isbn", "alike").alias("isbn")).where("isbn IS NOT NULL"))
    linked = spread_join(rated, links, "given_isbn")
    return (spread_join(linked, int_users.select("user_id"), "user_id", "left_semi")
            .select("user_id", "isbn", "given_isbn", "book_rating"))


def work_analytics(int_books: DataFrame, fct_ratings: DataFrame) -> DataFrame:
    """Rating statistics per work, all editions with the same title and author together.

    Ratings are summed per book and reader first, so a best-seller's rows meet its work as few rows,
    and a reader of several editions counts once.
    """
    checkpoint_root(int_books.sparkSession)
    work = ["title_key", "author"]
    editions = (int_books.where("isbn IS NOT NULL AND title IS NOT NULL AND author IS NOT NULL")
                .select(title_key(F.col("title")).alias("title_key"), "author", "isbn").distinct())
    per_reader = fct_ratings.groupBy("isbn", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("book_rating").alias("s")).checkpoint()
    per_book = per_reader.groupBy("isbn").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    n = F.coalesce("n", F.lit(0))
    works = editions.join(per_book, "isbn", "left").groupBy(*work).agg(
        F.count(F.lit(1)).alias("editions"), F.sum(n).alias("ratings"), F.sum("s").alias("total"),
        F.min(F.struct((-n).alias("fewer"), "isbn"))["isbn"].alias("main_isbn"))
    readers = (spread_join(per_reader.select("isbn", "user_id"), editions, "isbn")
               .select(*work, "user_id").distinct().groupBy(*work).agg(F.count(F.lit(1)).alias("readers")))
    return works.join(readers, work, "left").select(
        *work, "editions", "ratings", F.coalesce("readers", F.lit(0)).alias("readers"),
        F.try_divide(F.col("total").cast("double"), "ratings").alias("avg_rating"), "main_isbn")


def infer_reader_countries(int_users: DataFrame, min_readers: int = 5, min_share: float = 0.9) -> DataFrame:
    """Every reader's country, and whether it comes from the location, the region or is unknown.

    A region stands for a country if it has at least ``min_readers`` readers of known country and
    ``min_share`` of them, more than half, live in that one. Inferred countries are no evidence.
    """
    if not 0.5 < min_share <= 1:
        raise ValueError(f"min_share must be above 0.5 and at most 1, not {min_share}")
    known = int_users.where((F.col("country") != UNKNOWN) & (F.col("region") != UNKNOWN)).groupBy("region", "country").agg(
        F.count(F.lit(1)).alias("n"))
    regions = (known.groupBy("region").agg(F.sum("n").alias("readers"), F.max(F.struct("n", "country")).alias("most"))
               .where((F.col("readers") >= min_readers) & (F.col("most.n") / F.col("readers") >= min_share))
               .select("region", F.col("most.country").alias("inferred")))
    own = F.col("country") != UNKNOWN
    return spread_join(int_users.select("user_id", "region", "country"), regions, "region", "left").select(
        "user_id", F.when(own, F.col("country")).otherwise(F.coalesce("inferred", F.lit(UNKNOWN))).alias("country"),
        F.when(own, "location").when(F.col("inferred").isNotNull(), "region").otherwise("none").alias("country_source"))
