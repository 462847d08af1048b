"""Language identification and quality scores: held-out accuracy and edge cases."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bookflow.llm import jobs, languages, quality


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_languages_are_found(spark):
    docs = spark.read.parquet(f"{_folder()}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, _folder()).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert np.mean([r.accepted for r in rows]) > 0.99
    assert all(0 <= r.score <= 1 for r in rows)


def test_probabilities_sum_to_one():
    codes, _ = languages.trigram_codes(["the cat sat on the mat", "a dog"], languages.symbol_table())
    seen, counts = np.unique(codes, return_counts=True)
    model = languages.fit(seen, counts)
    for context in (0, 20, int(seen[3]) // languages.SYMBOLS, 99 * languages.SYMBOLS + 98):
        following = context * languages.SYMBOLS + np.arange(languages.SYMBOLS)
        assert abs(np.exp(model.log_probabilities(following)).sum() - 1) < 1e-9


def test_texts_do_not_influence_each_other():
    table = languages.symbol_table()
    joined, edges = languages.trigram_codes(["ab c", "", "12", "Éa!", "b"], table)
    for text, first, last in zip(["ab c", "", "12", "Éa!", "b"], edges, edges[1:]):
        assert joined[first:last].tolist() == languages.trigram_codes([text], table)[0].tolist()


def test_undetermined_and_rejected_texts(spark):
    known = [("en", "the people of the town went to the river and sang there all night " * 5)] * 3
    known += [("de", "die leute der stadt gingen an den fluss und sangen dort die ganze nacht " * 5)] * 3
    models = languages.learn_languages(spark.createDataFrame([*known, (None, "xyz"), ("fr", None)], "lang string, text string"))
    assert sorted(models) == ["de", "en"]
    texts = ["THE TOWN and the river", "der fluss und die stadt", None, "", "123 !? 🙂", "жители города пошли к реке и пели там всю ночь напролёт", "qxzj vkqw zzxq jjqk " * 9]
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    got = [r[0] for r in df.select(languages.identify(F.col("text"), models)).collect()]
    assert [g["lang"] for g in got[:5]] == ["en", "de", "und", "und", "und"]
    assert [g["accepted"] for g in got] == [True, True, False, False, False, False, False]
    assert {r[0]["lang"] for r in df.select(languages.identify(F.col("text"), {})).collect()} == {"und"}
    assert languages.learn_languages(spark.createDataFrame([], "lang string, text string")) == {}


def test_held_out_quality_is_ranked(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL")
    rows = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad[None, :]).mean() > 0.9
    assert all(r.predicted == int(r.score >= 0.5) for r in rows)


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, quality.STATISTICS), dtype=np.float32)
    y = ((x[:, 2] > 0.5) ^ (x[:, 5] > 0.3)).astype(float)
    trees = quality.fit_trees(x[:3000], y[:3000])
    assert ((trees.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_scores_without_usable_labels():
    nothing = np.zeros((0, quality.STATISTICS), np.float32)
    assert quality.fit_trees(nothing, np.zeros(0)).scores(np.zeros((2, quality.STATISTICS), np.float32)).tolist() == [0.5, 0.5]


def test_statistics_of_odd_texts():
    rows = quality.text_statistics(pa.array([None, "", "a a b", "x" * 3_000_000, " "]))
    assert not rows[0].any() and not rows[1].any() and np.isfinite(rows).all()
    assert abs(rows[2][len(quality.BYTE_CLASSES) + 4] - 2 / 3) < 1e-6
