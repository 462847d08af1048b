"""MinHash signatures and banded locality-sensitive hashing for set similarity.

A set's signature holds, for each of ``bands * rows`` seeded hash functions, the smallest
hash of its members; two sets agree on a position with probability equal to their Jaccard
similarity. Signatures are built with a grouped ``min`` (combined on the map side, so a
very large set never gathers in one task), and candidate pairs are sets that agree on all
positions of at least one band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signatures(members: DataFrame, set_col: str, item_col: str, n_hashes: int) -> DataFrame:
    """(set_col, sig) where ``sig`` is the array of ``n_hashes`` minimum hashes."""
    hashed = members.select(set_col, F.explode(F.sequence(F.lit(0), F.lit(n_hashes - 1))).alias("h"),
                            item_col)
    mins = hashed.groupBy(set_col, "h").agg(F.min(F.xxhash64(F.col(item_col), F.col("h"))).alias("m"))
    return mins.groupBy(set_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("h", "m"))), lambda s: s["m"]).alias("sig"))


def lsh_candidates(sigs: DataFrame, set_col: str, bands: int, rows: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, that share all ``rows`` signature values of some band."""
    banded = sigs.select(set_col, F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))).alias("band", "bucket"))
    left = banded.select(F.col(set_col).alias("a"), "band", "bucket")
    right = banded.select(F.col(set_col).alias("b"), "band", "bucket")
    return left.join(right, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def estimated_jaccard(pairs: DataFrame, sigs: DataFrame, set_col: str, n_hashes: int) -> DataFrame:
    """Pairs with the share of signature positions on which the two sets agree."""
    sa = sigs.select(F.col(set_col).alias("a"), F.col("sig").alias("sa"))
    sb = sigs.select(F.col(set_col).alias("b"), F.col("sig").alias("sb"))
    agree = F.aggregate(F.zip_with("sa", "sb", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0),
                        lambda acc, v: acc + v)
    return pairs.join(sa, "a").join(sb, "b").select("a", "b", (agree / F.lit(float(n_hashes))).alias("est"))
