"""Analytics jobs against brute-force computations and their stated error bounds."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookflow import jobs
from bookflow.plans import analytics as A
from bookflow.plans import sql
from bookflow.plans.build import ModelSet
from conftest import duck_rows, sf_dir


@pytest.fixture(scope="module")
def small(spark):
    return ModelSet.from_dir(spark, sf_dir("sf0.001"))


@pytest.fixture(scope="module")
def medium(spark):
    return ModelSet.from_dir(spark, sf_dir("sf0.01"))


def test_components_match_union_find(small):
    edges = [(r.user_id, r.isbn) for r in small.fct_ratings.select("user_id", "isbn").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, b in edges:
        parent[find(("u", u))] = find(("b", b))
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        users = [n[1] for n in nodes if n[0] == "u"]
        books = [n for n in nodes if n[0] == "b"]
        for u in users:
            expected[u] = (min(users), len(users), len(books))
    got = {r.user_id: (r.component_id, r.component_users, r.component_books)
           for r in A.reader_book_components(small.fct_ratings).collect()}
    assert got == expected


def _walk(edges, start):
    targets = collections.defaultdict(set)
    for raw, canon in edges:
        if raw != canon:
            targets[raw].add(canon)
    seen, node, hops = {start}, start, 0
    while targets.get(node):
        if len(targets[node]) > 1:
            return None, None
        node = next(iter(targets[node]))
        hops += 1
        if node in seen:
            return None, None
        seen.add(node)
    return node, hops


def test_alias_closure_matches_walk(spark):
    # Made-up alias rows covering a chain, a conflict, a cycle and an identity row.
    rows = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("x", "z"), ("p", "q"), ("q", "p"),
            ("s", "s"), ("t", "x"), ("a", "b")]
    got = {r.raw_author: (r.resolved_author, r.hops)
           for r in A.author_alias_closure(spark.createDataFrame(rows, "raw_author string, canonical_author string"))
           .collect()}
    assert got == {raw: _walk(rows, raw) for raw, _ in rows}


def test_alias_closure_on_seed(spark, small):
    rows = [(r.raw_author, r.canonical_author) for r in small.raw.author_aliases.collect()]
    got = {r.raw_author: (r.resolved_author, r.hops) for r in A.author_alias_closure(small.raw.author_aliases).collect()}
    assert got == {raw: _walk(rows, raw) for raw, _ in rows}


def test_biases_solve_the_normal_equations(small):
    rows = small.fct_ratings.select("user_id", "isbn", "book_rating").collect()
    users = sorted({r.user_id for r in rows})
    books = sorted({r.isbn for r in rows})
    ui = {u: i for i, u in enumerate(users)}
    bi = {b: len(users) + i for i, b in enumerate(books)}
    mu = np.mean([r.book_rating for r in rows])
    a = np.eye(len(users) + len(books)) * 10.0
    y = np.zeros(len(users) + len(books))
    for r in rows:
        i, j = ui[r.user_id], bi[r.isbn]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        y[i] += r.book_rating - mu
        y[j] += r.book_rating - mu
    x = np.linalg.solve(a, y)
    got = {(r.entity, r.id): r.bias for r in A.rating_baseline_biases(small.fct_ratings).collect()}
    assert abs(got[("global", "all")] - mu) < 1e-9
    for u in users:
        assert abs(got[("user", str(u))] - x[ui[u]]) < 1e-3
    for b in books:
        assert abs(got[("book", b)] - x[bi[b]]) < 1e-3


def test_prediction_no_worse_than_book_means(medium):
    pred = A.predict_ratings(medium.fct_ratings)
    assert pred.where((F.col("prediction") < 1) | (F.col("prediction") > 10)).count() == 0
    held = medium.fct_ratings.where(A.held_out(F.col("isbn"))).count()
    assert pred.count() == held
    assert A.rmse(pred) <= A.rmse(A.book_mean_baseline(medium.fct_ratings)) + 1e-9


def test_recommendations_are_unread_ranked_catalogue_books(small):
    k = 10
    recs = A.recommend_books(small.fct_ratings, small.int_books, k).collect()
    read = {(r.user_id, r.isbn) for r in small.fct_ratings.collect()}
    catalogue = {r.isbn for r in small.int_books.select("isbn").collect()}
    by_user = collections.defaultdict(list)
    for r in recs:
        by_user[r.user_id].append(r)
    assert set(by_user) == {u for u, _ in read}
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(k, len(catalogue - {b for u, b in read if u == user}))
        assert len({r.isbn for r in rows}) == len(rows)
        assert all((user, r.isbn) not in read and r.isbn in catalogue for r in rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


def test_approximate_readers_within_five_percent(medium):
    wide = medium.mart_book_analytics
    exact = {r.country: r.n for r in wide.groupBy("country").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in A.approx_readers_by_country(wide).collect():
        assert abs(r.approx_readers - exact[r.country]) <= 0.05 * exact[r.country]


def test_approximate_quartiles_within_rank_tolerance(medium):
    wide = medium.mart_book_analytics
    values = collections.defaultdict(list)
    for r in wide.select("author", "book_rating").collect():
        values[r.author].append(r.book_rating)
    for r in A.approx_rating_quantiles_by_author(wide).collect():
        xs = sorted(values[r.author])
        n = len(xs)
        assert r.ratings == n and n >= 10
        tol = max(1, int(0.01 * n))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(rank - target) <= tol for rank in ranks)


def test_heavy_hitters(medium):
    stg = medium.stg_ratings
    total = stg.count()
    counts = {r.isbn: r.n for r in stg.groupBy("isbn").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.isbn: r.approx_rows for r in A.heavy_hitter_books(stg, 0.01).collect()}
    assert {b for b, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[b] >= 0.009 * total for b in got)
    assert all(abs(got[b] - counts[b]) <= 0.001 * total for b in got)


def test_sample_keeps_a_fraction(medium):
    fct = medium.fct_ratings
    rows = A.sampled_rating_distribution(fct, 0.01, seed=7).collect()
    kept = sum(r.sampled for r in rows)
    n = fct.count()
    assert abs(kept - 0.01 * n) <= 5 * np.sqrt(0.01 * n)
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9


def test_similar_books_finds_overlapping_reader_sets(spark):
    # Made-up reader sets with known overlaps: (a, b) J = 90/110, (c, d) J = 1, (e, f) J = 30/90.
    sets = {
        "a": range(0, 100), "b": range(10, 110),
        "c": range(200, 240), "d": range(200, 240),
        "e": range(300, 360), "f": range(330, 390),
        "g": range(500, 525),
    }
    rows = [(u, isbn, 5) for isbn, users in sets.items() for u in users]
    fct = spark.createDataFrame(rows, "user_id bigint, isbn string, book_rating bigint")
    got = {(r.isbn_a, r.isbn_b): r.est_jaccard for r in A.similar_books_by_readers(fct).collect()}
    truth = {}
    for x in sets:
        for y in sets:
            if x < y:
                sx, sy = set(sets[x]), set(sets[y])
                truth[(x, y)] = len(sx & sy) / len(sx | sy)
    for pair, j in truth.items():
        if j >= 0.6:
            assert pair in got
        if j < 0.4:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - truth[pair]) <= 0.1


def test_components_on_a_long_chain(spark):
    # Made-up chain of 60 readers, each sharing one book with the next, plus a separate pair.
    rows = [(u, f"b{u}", 5) for u in range(60)] + [(u + 1, f"b{u}", 5) for u in range(59)]
    rows += [(1000, "x", 5), (1001, "x", 5)]
    fct = spark.createDataFrame(rows, "user_id bigint, isbn string, book_rating bigint")
    got = {r.user_id: (r.component_id, r.component_users, r.component_books)
           for r in A.reader_book_components(fct).collect()}
    assert all(got[u] == (0, 60, 60) for u in range(60))
    assert got[1000] == got[1001] == (1000, 2, 1)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_co_rated_pairs_keep_their_error(spark, duck_factory, sf):
    exact = {(a, b): c for a, b, c, _ in duck_rows(duck_factory(sf), sql.statement("co_rated_book_pairs")) if c >= 8}
    got = {(r.isbn_a, r.isbn_b): r.approx_common_readers for r in jobs.co_rated_book_pairs_approx(spark, sf_dir(sf)).collect()}
    assert {p for p, c in exact.items() if c >= 10} <= set(got) <= set(exact)
    assert all(abs(n - exact[p]) <= 0.2 * exact[p] for p, n in got.items()) and len(got) > 10


def test_co_rated_pairs_of_very_active_readers(spark):
    # Readers 0 to 11 rated all books, so every pair has 12 common readers or more; the first 40 books have 60 more each.
    rows = [(u, f"b{i:03}") for u in range(12) for i in range(90)] + [(100 + u, f"b{i:03}") for u in range(60) for i in range(40)]
    rows += [(1000 + i, f"b{i % 90:03}") for i in range(900)] + [(5, "b001"), (7, "only one reader"), (None, "b002")]
    got = A.co_rated_book_pairs_approx(spark.createDataFrame(rows, "user_id bigint, isbn string")).collect()
    assert len(got) == 90 * 89 // 2
    for r in got:
        common = 72 if r.isbn_b < "b040" else 12
        assert abs(r.approx_common_readers - common) <= (0.2 * common if common == 72 else 0)
