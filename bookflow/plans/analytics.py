"""Analytics over the rating fact: approximate aggregates, graph components, alias
resolution, and a regularised bias model for rating prediction and recommendation.

Iterative jobs keep each round's state as a DataFrame and cut its lineage with a reliable
``checkpoint()`` (to the session's ``spark.checkpoint.dir``), so a lost executor only
recomputes the current round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root
from bookflow.operators.joins import spread_join
from bookflow.operators.ranking import global_rank
from bookflow.operators.sketches import estimated_jaccard, lsh_candidates, minhash_signatures


def _n() -> Column:
    return F.count(F.lit(1))


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# ---- approximate aggregates ------------------------------------------------------------

def approx_readers_by_country(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rating count and a HyperLogLog++ estimate of distinct readers per country."""
    return wide.groupBy("country").agg(
        _n().alias("ratings"), F.approx_count_distinct("user_id", rsd).alias("approx_readers"))


def approx_rating_quantiles_by_author(wide: DataFrame, min_ratings: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of ratings per author with at least ``min_ratings`` ratings;
    each is a rating whose rank lies within ``n / accuracy`` of the exact quantile rank."""
    q = F.percentile_approx("book_rating", [0.25, 0.5, 0.75], accuracy)
    grouped = wide.groupBy("author").agg(_n().alias("ratings"), q.alias("_q")).where(F.col("ratings") >= min_ratings)
    return grouped.select("author", "ratings", *[F.col("_q")[i].cast("bigint").alias(n)
                                                 for i, n in enumerate(["p25", "p50", "p75"])])


def heavy_hitter_books(stg_r: DataFrame, phi: float = 0.01) -> DataFrame:
    """Books holding at least ``phi`` of all staged rating rows, with estimated row counts.

    One pass with a frequent-items sketch: a task tracks a bounded number of books, however
    many there are, and one row leaves it. Estimates are off by at most a twentieth of ``phi`` of
    all rows, so every such book is found and none below nine tenths of ``phi``.
    """
    tracked, wanted = math.ceil(160 / phi), math.ceil(1.2 / phi)
    top = F.expr(f"approx_top_k(isbn, {wanted}, {tracked}) FILTER (WHERE isbn IS NOT NULL)")
    return (stg_r.agg(top.alias("top"), _n().alias("total")).select("total", F.inline("top").alias("isbn", "approx_rows"))
            .where(F.col("approx_rows") >= F.col("total") * (0.95 * phi)).select("isbn", "approx_rows"))


def sampled_rating_distribution(fct: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Share of each rating value in a Bernoulli sample keeping each row with ``fraction``."""
    kept = fct.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = kept.groupBy("book_rating").agg(_n().alias("sampled"))
    return counts.withColumn("share", F.col("sampled") / F.sum("sampled").over(Window.partitionBy()))


# ---- connected readers and books ---------------------------------------------------------

def reader_book_components(fct: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected components of the reader-book graph (an edge per rating), labelled by the
    smallest reader id, with reader and book counts per component.

    Each round propagates the smallest label from readers to their books and back (a join
    and a grouped ``min`` each way, partially combined so very popular books and very
    active readers never gather in one task), then shortcuts: every reader takes the label
    of the reader its label names, when smaller. Shortcutting lets labels jump along long
    chains, so the number of rounds grows with the logarithm of the graph's diameter
    rather than with the diameter. Stops when no label changes.
    """
    edges = _checkpoint(fct.select("user_id", "isbn").distinct())
    users = _checkpoint(edges.select("user_id").distinct().withColumn("label", F.col("user_id")))
    for _ in range(max_rounds):
        books = edges.join(users, "user_id").groupBy("isbn").agg(F.min("label").alias("blabel"))
        proposed = edges.join(books, "isbn").groupBy("user_id").agg(F.min("blabel").alias("cand"))
        spread = users.join(proposed, "user_id", "left").select(
            "user_id", "label", F.least(F.col("label"), F.coalesce("cand", F.col("label"))).alias("new"))
        hops = spread.select(F.col("user_id").alias("_lid"), F.col("new").alias("_via"))
        jumped = spread.join(hops, F.col("new") == F.col("_lid"), "left").select(
            "user_id", F.least(F.col("new"), F.coalesce("_via", F.col("new"))).alias("next"), "label")
        # The number of readers whose label moved is observed while the round is written.
        seen = Observation("labels_moved")
        users = _checkpoint(jumped.observe(seen, F.count_if(F.col("next") < F.col("label")).alias("moved"))
                            .select("user_id", F.col("next").alias("label")))
        if int(seen.get["moved"]) == 0:
            break
    else:
        raise RuntimeError(f"labels still move after {max_rounds} rounds")
    books = edges.join(users, "user_id").groupBy("isbn").agg(F.min("label").alias("label"))
    user_counts = users.groupBy("label").agg(_n().alias("component_users"))
    book_counts = books.groupBy("label").agg(_n().alias("component_books"))
    sizes = user_counts.join(book_counts, "label", "left")
    return users.join(sizes, "label").select(
        "user_id", F.col("label").alias("component_id"), "component_users",
        F.coalesce("component_books", F.lit(0)).cast("bigint").alias("component_books"))


# ---- alias chains ------------------------------------------------------------------------

RESOLVED, CONFLICT, PENDING = "resolved", "conflict", "pending"


def author_alias_closure(aliases: DataFrame) -> DataFrame:
    """Follow alias edges (raw -> canonical, identity rows ignored) from every raw spelling
    to a spelling with no outgoing edge. A spelling on the way with two or more targets, or
    a cycle, gives NULL.

    Pointer jumping: each round replaces a pending pointer by its target's pointer, doubling
    the distance covered, so a chain of length L resolves in about log2(L) rounds.
    """
    edges = aliases.select("raw_author", "canonical_author").distinct().where(
        F.col("raw_author") != F.col("canonical_author"))
    out = edges.groupBy(F.col("raw_author").alias("node")).agg(
        F.count_distinct("canonical_author").alias("deg"), F.min("canonical_author").alias("succ"))
    nodes = (aliases.select(F.col("raw_author").alias("node"))
             .unionByName(aliases.select(F.col("canonical_author").alias("node"))).distinct())
    state = nodes.join(out, "node", "left").select(
        "node",
        F.when(F.col("deg").isNull(), F.col("node")).when(F.col("deg") == 1, F.col("succ")).alias("ptr"),
        F.when(F.col("deg").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("hops"),
        F.when(F.col("deg").isNull(), F.lit(RESOLVED)).when(F.col("deg") == 1, F.lit(PENDING))
        .otherwise(F.lit(CONFLICT)).alias("status"))
    state = _checkpoint(state)
    n_nodes = state.count()
    for _ in range(int(math.ceil(math.log2(max(n_nodes, 2)))) + 2):
        t = state.select(F.col("node").alias("t_node"), F.col("ptr").alias("t_ptr"),
                         F.col("hops").alias("t_hops"), F.col("status").alias("t_status"))
        joined = state.join(t, F.col("ptr") == F.col("t_node"), "left")
        pending = F.col("status") == PENDING
        state = _checkpoint(joined.select(
            "node",
            F.when(pending, F.col("t_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(pending, F.col("hops") + F.col("t_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(pending, F.col("t_status")).otherwise(F.col("status")).alias("status")))
    starts = aliases.select(F.col("raw_author").alias("node")).distinct()
    resolved = F.col("status") == RESOLVED
    return starts.join(state, "node", "left").select(
        F.col("node").alias("raw_author"),
        F.when(resolved, F.col("ptr")).alias("resolved_author"),
        F.when(resolved, F.col("hops")).cast("int").alias("hops"))


# ---- regularised biases, prediction and recommendation -----------------------------------

def _fit(ratings: DataFrame, reg: float, reg_users: Sequence[float | None], tol: float = 1e-5, max_rounds: int = 200,
         checkpoint_every: int = 5) -> tuple[float, DataFrame, DataFrame]:
    """The fit of ``fit_biases`` for several reader regularisations at once, with columns ``b_u0, b_u1, ...``
    and ``b_i0, b_i1, ...`` in their order.

    The ratings are kept twice, dealt out by reader and by book, so a round shuffles sums alone."""
    rated = _checkpoint(ratings.select("user_id", "isbn", "book_rating"))
    mu = rated.agg(F.avg("book_rating")).first()[0]
    fits, res = range(len(reg_users)), F.col("book_rating") - F.lit(mu)

    def offsets(rows: DataFrame, key: str, name: str, other: str, regs: Sequence[float | None]) -> DataFrame:
        return rows.groupBy(key).agg(*[
            (F.lit(0.0) if regs[j] is None else F.sum(res - F.col(f"{other}{j}")) / (F.lit(regs[j]) + _n())).alias(f"{name}{j}")
            for j in fits])

    def with_offsets(rows: DataFrame, offset: DataFrame, key: str) -> DataFrame:
        # Tasks look offsets up in a hash table, as a merge join would sort all ratings again in every round.
        return rows.join(offset.hint("shuffle_hash"), key)

    def zeros(key: str, name: str) -> DataFrame:
        return rated.select(key).distinct().select(key, *[F.lit(0.0).alias(f"{name}{j}") for j in fits])

    if all(r is None for r in reg_users):
        known = rated.where("user_id IS NOT NULL").select("*", *[F.lit(0.0).alias(f"b_u{j}") for j in fits])
        return mu, _checkpoint(zeros("user_id", "b_u")), _checkpoint(offsets(known, "isbn", "b_i", "b_u", [reg] * len(fits)))
    parts = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_user, by_book = (rated.repartition(parts, key).persist() for key in ("user_id", "isbn"))
    book_b = zeros("isbn", "b_i")
    for round_no in range(1, max_rounds + 1):
        user_b = offsets(with_offsets(by_book, book_b, "isbn"), "user_id", "b_u", "b_i", reg_users)
        new_b = offsets(with_offsets(by_user, user_b, "user_id"), "isbn", "b_i", "b_u", [reg] * len(fits))
        # Cached rounds are cheap to reuse; every few rounds the state is written to the
        # reliable checkpoint folder so lineage (and recomputation after a loss) stays short.
        new_b = _checkpoint(new_b) if round_no % checkpoint_every == 0 else new_b.persist()
        old = book_b.select("isbn", *[F.col(f"b_i{j}").alias(f"old{j}") for j in fits])
        moved = [F.abs(F.col(f"b_i{j}") - F.col(f"old{j}")) for j in fits]
        delta = new_b.join(old, "isbn").agg(F.max(F.greatest(*moved, F.lit(0.0)))).first()[0]
        book_b.unpersist()
        book_b = new_b
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"offsets still move by {delta} after {max_rounds} rounds")
    user_b = _checkpoint(offsets(with_offsets(by_book, book_b, "isbn"), "user_id", "b_u", "b_i", reg_users))
    fitted = mu, user_b, _checkpoint(book_b)
    for kept in (by_user, by_book, book_b):
        kept.unpersist()
    return fitted


def fit_biases(ratings: DataFrame, reg: float = 10.0, tol: float = 1e-5, max_rounds: int = 200,
               reg_user: float | None = -1.0, checkpoint_every: int = 5):
    """Global mean ``mu`` and offsets ``b_u``, ``b_i`` minimising
    ``sum (r - mu - b_u - b_i)^2 + reg_user * sum b_u^2 + reg * sum b_i^2``.

    ``reg_user`` defaults to ``reg``; ``None`` fits no reader offsets (all zero). Exact
    block coordinate descent: each round solves every reader offset given the book
    offsets, then every book offset given the reader offsets, as grouped sums. Returns
    ``(mu, user_bias, book_bias)`` with columns (user_id, b_u) and (isbn, b_i).
    """
    reg_u = reg if reg_user is not None and reg_user < 0 else reg_user
    mu, user_b, book_b = _fit(ratings, reg, [reg_u], tol, max_rounds, checkpoint_every)
    return mu, user_b.withColumnRenamed("b_u0", "b_u"), book_b.withColumnRenamed("b_i0", "b_i")


def rating_baseline_biases(fct: DataFrame, reg: float = 10.0) -> DataFrame:
    """Rows (entity, id, bias): the global mean and every reader and book offset."""
    mu, user_b, book_b = fit_biases(fct, reg)
    spark = fct.sparkSession
    glob = spark.createDataFrame([("global", "all", float(mu))], "entity string, id string, bias double")
    users = user_b.select(F.lit("user").alias("entity"), F.col("user_id").cast("string").alias("id"),
                          F.col("b_u").alias("bias"))
    books = book_b.select(F.lit("book").alias("entity"), F.col("isbn").alias("id"), F.col("b_i").alias("bias"))
    return glob.unionByName(users).unionByName(books)


def held_out(isbn: Column) -> Column:
    """The evaluation split: ratings of books whose ISBN ends in 0 or 5."""
    return F.substring(isbn, -1, 1).isin("0", "5")


def _clamp(c: Column, lo: float = 1.0, hi: float = 10.0) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _predicted(mu: float, user_offset: str, book_offset: str) -> Column:
    return _clamp(F.lit(mu) + F.coalesce(user_offset, F.lit(0.0)) + F.coalesce(book_offset, F.lit(0.0)))


def _score(test: DataFrame, mu: float, user_b: DataFrame, book_b: DataFrame) -> DataFrame:
    scored = test.join(user_b, "user_id", "left").join(book_b, "isbn", "left")
    return scored.select("user_id", "isbn", "book_rating", _predicted(mu, "b_u", "b_i").alias("prediction"))


def choose_reader_reg(train: DataFrame, reg: float = 10.0, candidates=(10.0, 100.0, None)):
    """Pick the reader-offset regularisation by validation on books held out of ``train``
    the same way evaluation books are (by the ISBN's last character), so the choice is
    evaluated on books the model has not seen. ``None`` (no reader offsets) wins ties.
    Every candidate is fitted to the tolerance of the final model."""
    inner_val = F.substring(F.col("isbn"), -1, 1).isin("1", "6")
    mu, user_b, book_b = _fit(train.where(~inner_val), reg, candidates)
    scored = train.where(inner_val).join(user_b, "user_id", "left").join(book_b, "isbn", "left")
    errors = scored.agg(*[F.sqrt(F.avg((_predicted(mu, f"b_u{j}", f"b_i{j}") - F.col("book_rating")) ** 2))
                          for j in range(len(candidates))]).first()
    best, best_err = None, None
    for cand, err in zip(candidates, errors):
        if err is not None and (best_err is None or err < best_err - 1e-12):
            best, best_err = cand, err
    return best


def predict_ratings(fct: DataFrame, reg: float = 10.0) -> DataFrame:
    """Fit the bias model on the training split (reader regularisation chosen by inner
    validation) and predict every held-out rating, clamped to 1..10; readers or books
    unseen in training get a zero offset."""
    fct = _checkpoint(fct.select("user_id", "isbn", "book_rating"))
    train = fct.where(~held_out(F.col("isbn")))
    test = fct.where(held_out(F.col("isbn")))
    mu, user_b, book_b = fit_biases(train, reg, reg_user=choose_reader_reg(train, reg))
    return _score(test, mu, user_b, book_b)


def book_mean_baseline(fct: DataFrame) -> DataFrame:
    """Held-out rows predicted by the book's mean training rating (global mean if unseen)."""
    train = fct.where(~held_out(F.col("isbn")))
    test = fct.where(held_out(F.col("isbn")))
    mu = train.agg(F.avg("book_rating")).first()[0]
    means = train.groupBy("isbn").agg(F.avg("book_rating").alias("m"))
    return test.join(means, "isbn", "left").select(
        "user_id", "isbn", "book_rating", F.coalesce("m", F.lit(mu)).alias("prediction"))


def rmse(pred: DataFrame) -> float:
    return pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("book_rating")) ** 2))).first()[0]


def recommend_books(fct: DataFrame, books: DataFrame, k: int = 10, reg: float = 10.0) -> DataFrame:
    """Top ``k`` unread catalogue books per reader by predicted rating under the bias model.

    The predicted rating ``mu + b_u + b_i`` orders a reader's candidates by ``b_i`` alone,
    so every reader shares one global book ranking. A reader's top ``k`` unread books are the
    first ``k`` ranks missing among the ranks of the books read, see ``_first_unread``: no
    reader is paired with more than ``k`` books.
    """
    fct = _checkpoint(fct.select("user_id", "isbn", "book_rating"))
    mu, user_b, book_b = fit_biases(fct, reg, reg_user=choose_reader_reg(fct, reg))
    catalogue = books.select("isbn").distinct().join(book_b, "isbn", "left").select(
        "isbn", F.coalesce("b_i", F.lit(0.0)).alias("b_i"))
    ranked = _checkpoint(global_rank(_checkpoint(catalogue), [F.col("b_i").desc(), F.col("isbn").asc()]))
    read = spread_join(fct.select("user_id", "isbn"), ranked.select("isbn", "grank"), "isbn", "left").select("user_id", "grank")
    unread = _first_unread(read, k).join(user_b, "user_id", "left")
    top = spread_join(unread, ranked, "grank")
    score = _clamp(F.lit(mu) + F.coalesce("b_u", F.lit(0.0)) + F.col("b_i"))
    return top.select("user_id", "rank", "isbn", score.alias("score"))


def _first_unread(read: DataFrame, k: int) -> DataFrame:
    """``user_id, grank, rank``: the ``k`` least ranks from 1 on that a reader's rows ``(user_id, grank)`` lack.

    Below the i-th of a reader's ranks r, ``r - i`` are missing, so each gap between two neighbours
    tells which of the first ``k`` it holds. Ranks may repeat; rows without rank have only their reader.
    """
    of_reader = Window.partitionBy("user_id").orderBy(F.col("grank").asc_nulls_last())
    # Ranks up to here, none for readers of unranked books alone.
    placed = read.select("user_id", "grank", F.lead("grank").over(of_reader).alias("_next"), F.row_number().over(of_reader).alias("_row"),
                         F.when(F.col("grank").isNotNull(), F.dense_rank().over(of_reader)).otherwise(0).alias("_below"))

    def gap(after: Column, before: Column, below: Column) -> Column:
        last = F.least(before - 1, below + k)
        return F.when(last > after, F.transform(F.sequence(after + 1, last), lambda g: F.struct(g.alias("grank"), (g - below).cast("int").alias("rank"))))

    none = F.lit(0).cast("bigint")
    first = F.when(F.col("_row") == 1, gap(none, F.coalesce("grank", F.lit(k + 1)), none))
    later = F.when(F.col("grank").isNotNull(), gap(F.col("grank"), F.coalesce("_next", F.col("grank") + k + 1), F.col("_below").cast("bigint")))
    empty = F.array().cast("array<struct<grank:bigint,rank:int>>")
    return placed.select("user_id", F.inline(F.concat(F.coalesce(first, empty), F.coalesce(later, empty))))


# ---- books with overlapping readers ------------------------------------------------------

def similar_books_by_readers(fct: DataFrame, min_readers: int = 20, threshold: float = 0.5,
                             bands: int = 64, rows: int = 4) -> DataFrame:
    """Pairs of books (at least ``min_readers`` readers each) whose reader sets overlap, with
    a MinHash estimate of their Jaccard similarity.

    With 64 bands of 4 hashes, a pair of similarity 0.6 becomes a candidate with
    probability above 0.9998, and the 256-position estimate has a standard error near 0.03,
    so pairs at 0.6 or more are reported and pairs under 0.4 are not, except with tiny
    probability. Candidates are estimated pairs at or above ``threshold``.
    """
    readers = fct.select("isbn", "user_id").distinct()
    sizes = readers.groupBy("isbn").agg(_n().alias("n"))
    kept = readers.join(sizes.where(F.col("n") >= min_readers).select("isbn"), "isbn", "left_semi")
    n_hashes = bands * rows
    sigs = _checkpoint(minhash_signatures(kept, "isbn", "user_id", n_hashes))
    pairs = lsh_candidates(sigs, "isbn", bands, rows)
    scored = estimated_jaccard(pairs, sigs, "isbn", n_hashes)
    return scored.where(F.col("est") >= threshold).select(
        F.col("a").alias("isbn_a"), F.col("b").alias("isbn_b"), F.col("est").alias("est_jaccard"))


# ---- books with common readers -----------------------------------------------------------

def _common_readers(readers: DataFrame, least: int, exact_below: int | None = None) -> DataFrame:
    """``isbn_a, isbn_b, common`` for pairs in distinct ``readers (isbn, user_id)`` sharing ``least`` or more.

    Each book first leaves out its ``least - 1`` most active readers: two books with ``least``
    common readers still share one of the rest, so the long lists of very active readers
    need not be paired. Then the readers left out are looked up for the pairs that met. Pairs
    that share ``exact_below`` or more of the rest are spared that and get the middle of what is
    possible, at most ``least - 1`` off.

    Books go by numbers until the end, as pairs are many and ISBNs several times as wide.
    """
    popular = readers.groupBy("isbn").agg(_n().alias("n")).where(F.col("n") >= least)
    popular = _checkpoint(popular.select("isbn", F.monotonically_increasing_id().alias("book")))
    readers = _checkpoint(readers.join(popular, "isbn").select("book", "user_id"))
    active = readers.groupBy("user_id").agg(_n().alias("books"))
    # One order of readers for all books, or similar books could leave out different ones.
    most_active = F.row_number().over(Window.partitionBy("book").orderBy(F.col("books").desc(), "user_id"))
    aside = _checkpoint(readers.join(active, "user_id").withColumn("place", most_active).where(F.col("place") < least)
                        .select("book", "user_id"))
    rest = _checkpoint(readers.join(aside, ["book", "user_id"], "left_anti"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("book").alias(f"book_{name}"), "user_id")

    def named(pairs: DataFrame) -> DataFrame:
        for name in ("a", "b"):
            pairs = pairs.join(popular.select(F.col("isbn").alias(f"_{name}"), F.col("book").alias(f"book_{name}")), f"book_{name}")
        return pairs.select(F.least("_a", "_b").alias("isbn_a"), F.greatest("_a", "_b").alias("isbn_b"), "common")

    pair = ["book_a", "book_b"]
    met = _checkpoint(side(rest, "a").join(side(rest, "b"), "user_id").where("book_a < book_b").groupBy(*pair).agg(_n().alias("common")))
    few = met if exact_below is None else met.where(F.col("common") < exact_below)
    left_out = (few.select(*pair).join(side(aside, "a"), "book_a").join(side(readers, "b"), ["book_b", "user_id"], "left_semi")
                .unionByName(few.select(*pair).join(side(aside, "b"), "book_b").join(side(rest, "a"), ["book_a", "user_id"], "left_semi")))
    exact = (few.unionByName(left_out.select(*pair, F.lit(1).cast("bigint").alias("common")))
             .groupBy(*pair).agg(F.sum("common").alias("common")).where(F.col("common") >= least))
    if exact_below is None:
        return named(exact)
    return named(exact.unionByName(met.where(F.col("common") >= exact_below).withColumn("common", F.col("common") + least - 1)))


def _readers(fct: DataFrame) -> DataFrame:
    return fct.where("user_id IS NOT NULL AND isbn IS NOT NULL").select("isbn", "user_id").distinct()


def co_rated_book_pairs(fct: DataFrame, min_common: int = 5) -> DataFrame:
    """Pairs of books that at least ``min_common`` of the same readers rated, with the Jaccard similarity
    of their sets of readers."""
    readers = _checkpoint(_readers(fct))
    pairs = _common_readers(readers, min_common)
    for name in ("a", "b"):
        pairs = pairs.join(readers.groupBy(F.col("isbn").alias(f"isbn_{name}")).agg(_n().alias(f"n_{name}")), f"isbn_{name}")
    return pairs.select("isbn_a", "isbn_b", F.col("common").alias("common_readers"),
                        (F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("jaccard"))


def co_rated_book_pairs_approx(fct: DataFrame, min_common: int = 10, error: float = 0.2) -> DataFrame:
    """Pairs of books that at least ``min_common`` of the same readers rated, with their number.

    The number is exact for pairs with few common readers and off by at most the share ``error``
    for others, which saves looking up the most active readers of often paired books.
    """
    pairs = _common_readers(_readers(fct), min_common, exact_below=math.ceil((min_common - 1) / error))
    return pairs.withColumnRenamed("common", "approx_common_readers").select("isbn_a", "isbn_b", "approx_common_readers")
