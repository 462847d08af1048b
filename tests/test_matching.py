"""Matching beyond exact keys, anonymous exports, and checks repeated after changes."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bookflow import jobs
from bookflow.plans import anonymous, matching
from bookflow.plans import sql as statements
from bookflow.plans.build import ModelSet
from bookflow.plans.models import int_books
from conftest import assert_same_rows, duck_rows, sf_dir, spark_rows


def _key(name):
    return "".join(c for c in name.lower() if c.isalpha())


def _expected_names(authors, aliases):
    """The same rules, followed one author at a time."""
    aliases = [(r, c) for r, c in aliases if _key(r) and _key(c)]
    targets, listed, spelled = defaultdict(set), {}, defaultdict(Counter)
    for raw, name in aliases:
        targets[_key(raw)].add(_key(name))
        listed[_key(name)] = min(name, listed.get(_key(name), name))
    for a in authors:
        spelled[_key(a)][a] += 1
    names = {}
    for a in set(authors):
        at, seen = _key(a), set()
        while len(targets[at]) == 1 and targets[at] != {at}:
            seen.add(at)
            (at,) = targets[at]
            if at in seen:
                at = _key(a)
                break
        usual = min(spelled[at].items(), key=lambda s: (-s[1], s[0]), default=(None,))[0]
        names[a] = a if not _key(a) else listed[at].strip() if at in listed else usual
    return names


def test_authors_get_the_name_at_the_end_of_their_aliases(spark):
    # Made-up names: chains, a circle that others lead into, two targets, an alias of itself.
    aliases = [("A. One", "B Two"), ("b two", "C Three"), ("c. THREE", " D Four "), ("X", "Y"), ("Y", "Z"), ("Z", "X"), ("W", "X"),
               ("M", "N"), ("M", "O"), ("Self", "SELF"), ("A. One", "B Two"), ("?", "Q"), ("Q", "!")]
    rng = random.Random(5)
    aliases += [(f"n{chr(97 + rng.randrange(20))}", f"n{chr(97 + rng.randrange(20))}") for _ in range(18)]
    authors = ["a.one", "A. ONE", "a one", "B two", "C three", "x", "X.", "y", "w", "W", "W", "M", "m.", "n", "self", "Nobody", "?", "-", "Q"]
    authors += [f"N{chr(97 + i)}" for i in range(20)]
    books = spark.createDataFrame([(a,) for a in [*authors, None]], "author string")
    listed = spark.createDataFrame(aliases, "raw_author string, canonical_author string")
    got = {r.raw_author: r.canonical_author for r in matching.canonical_authors(books, listed).collect()}
    assert got == _expected_names(authors, aliases)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stored_author_names_serve_the_book_models_as_alias_list(spark, sf):
    m = ModelSet.from_dir(spark, sf_dir(sf))
    names = jobs.canonical_authors(spark, sf_dir(sf))
    aliases = [tuple(r) for r in m.raw.author_aliases.select("raw_author", "canonical_author").collect()]
    staged = [r.author for r in m.stg_books.select("author").collect() if r.author is not None]
    expected = _expected_names(staged, aliases)
    assert {r.raw_author: r.canonical_author for r in names.collect()} == expected
    renamed = int_books(m.stg_books, names, m.as_of)
    assert renamed.count() == m.stg_books.count()
    assert {r.author for r in renamed.select("author").collect() if r.author is not None} == set(expected.values())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["relink_ratings", "mart_work_analytics", "infer_reader_countries"])
def test_result_matches_sql(spark, duck_factory, sf, name):
    got = spark_rows(getattr(jobs, name)(spark, sf_dir(sf)))
    assert got
    assert_same_rows(got, duck_rows(duck_factory(sf), statements.statement(name)))


def test_isbns_are_linked_by_their_plain_form(spark):
    # 978-0-306-40615-7 is 0306406152; 978-0-8044-2957-3 is 080442957X.
    ratings = ["0306406152", "978-0-306-40615-7", "9780306406158", "0-8044-2957-x", "9780804429573", "--", "", None, "ab 1"]
    stg = spark.createDataFrame([(1, i, 5) for i in ratings], "user_id bigint, isbn string, book_rating bigint")
    books = spark.createDataFrame([(i,) for i in ["0306406152", "0-306-40615-2", "080442957X", "?", "AB1", "Ab1", None]], "isbn string")
    users = spark.createDataFrame([(1,)], "user_id bigint")
    got = {r.given_isbn: r.isbn for r in matching.relink_ratings(stg, books, users).collect()}
    assert got == {"0306406152": "0306406152", "978-0-306-40615-7": "0-306-40615-2", "0-8044-2957-x": "080442957X",
                   "9780804429573": "080442957X", "ab 1": "AB1"}


def _expected_traits(readers, k):
    """The same rounds over single readers; traits are country, region, city and age group."""
    left, placed = dict(readers), {}
    for place in (None, 2, 1, 3, 0):
        if place is not None:
            left = {u: (*t[:place], "*", *t[place + 1:]) for u, t in left.items()}
        n = Counter(left.values())
        placed |= {u: t for u, t in left.items() if n[t] >= k}
        left = {u: t for u, t in left.items() if n[t] < k}
    return placed


@pytest.mark.parametrize("n", [0, 3, 40, 400])
def test_traits_are_hidden_until_enough_readers_share_them(spark, n):
    rng = random.Random(n)
    readers = {u: tuple(rng.choice(values) for values in (["A", "A", "A", "B", None], "rst", "uvwxyz", "12")) for u in range(n)}
    df = spark.createDataFrame([(u, *t) for u, t in readers.items()], "user_id bigint, country string, region string, city string, age_group string")
    got = {r[0]: tuple(r[1:]) for r in anonymous.shared_traits(df, 5).collect()}
    assert got == _expected_traits(readers, 5)


def test_export_keeps_ratings_but_no_way_back_to_readers(spark):
    m = ModelSet.from_dir(spark, sf_dir("sf0.01"))
    rows = jobs.anonymous_ratings_export(spark, sf_dir("sf0.01"))
    fact = m.fct_ratings.select("user_id", "isbn", "book_rating").checkpoint()
    users = {r.user_id: tuple(r)[1:] for r in m.int_users.select("user_id", *anonymous.TRAITS).join(fact, "user_id", "left_semi").collect()}
    placed = _expected_traits(users, 10)
    rated = [r for r in fact.collect() if r.user_id in placed]
    assert Counter(tuple(r)[1:] for r in rows.collect()) == Counter((r.isbn, r.book_rating, *placed[r.user_id]) for r in rated)
    sizes = rows.groupBy(*anonymous.TRAITS).agg(F.count_distinct("reader").alias("n"))
    assert sizes.agg(F.min("n")).first()[0] >= 10
    assert rows.select("reader").distinct().count() == len({r.user_id for r in rated})
    second = jobs.anonymous_ratings_export(spark, sf_dir("sf0.01"))
    assert second.join(rows, "reader", "left_semi").isEmpty()
