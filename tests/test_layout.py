"""Files of clustered tables: filters on either cluster column skip most of them."""

import random
from glob import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bookflow.sources.sinks import clustered, z_order


def test_key_alternates_the_bits_of_both_texts(spark):
    texts = [None, "", "A", "Ab", "Ünal", "Zoë", "日本", "Long name"]
    rows = [(a, b) for a in texts for b in texts]
    got = spark.createDataFrame(rows, "a string, b string").select("a", "b", z_order(F.col("a"), F.col("b")).alias("z")).collect()

    def bits(text):
        return f"{int.from_bytes((text or '').encode()[:3].ljust(3, b'\0')):024b}"

    assert [r.z for r in got] == [int("".join(x + y for x, y in zip(bits(r.a), bits(r.b))), 2) for r in got]


@pytest.mark.parametrize("interleaved,most", [(False, {"author": 0.1, "country": 1.0}), (True, {"author": 0.4, "country": 0.4})])
def test_filters_on_either_column_skip_most_files(spark, tmp_path, interleaved, most):
    rng = random.Random(3)
    authors = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)).capitalize() for _ in range(500)]
    countries = [*["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)).capitalize() for _ in range(60)], *["Common"] * 30]
    rows = [(rng.choice(authors), rng.choice(countries), i) for i in range(20_000)]
    df = spark.createDataFrame(rows, "author string, country string, id bigint")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        clustered(df, ["author", "country"], ["id"], interleaved).write.parquet(f"{tmp_path}/t")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    groups = [g for f in glob(f"{tmp_path}/t/*.parquet") for m in [pq.read_metadata(f)] for g in map(m.row_group, range(m.num_row_groups))]
    assert len(groups) > 50 and sum(g.num_rows for g in groups) == len(rows)
    for place, (column, values) in enumerate({"author": authors, "country": countries[:60]}.items()):
        stats = [g.column(place).statistics for g in groups]
        read = sum(s.min <= v <= s.max for s in stats for v in values) / len(stats) / len(values)
        assert read <= most[column], (column, read)
        if not interleaved and column == "country":
            assert read > 0.8
