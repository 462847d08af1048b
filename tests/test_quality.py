"""Every kind of data check finds the faults planted in rows made up for the test."""

from pyspark.sql import functions as F

from bookflow.operators import quality as q


def test_checks_find_planted_faults(spark):
    books = spark.createDataFrame(
        [("a", 1990, "old"), ("a", 1, "old"), (None, None, None), (None, 2000, "odd"), ("b", 2001, "new")],
        "isbn string, year int, band string")
    ratings = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "isbn string")
    checks = [
        q.not_null("books", "isbn"), q.not_null("books", "band", q.WARN),
        q.expression("books", "year", lambda: F.col("year") > 1000),
        q.unique("books", "isbn"), q.accepted_values("books", "band", ["old", "new"]),
        q.relationship("ratings", "isbn", "books", severity=q.WARN), q.unique("books", "year"),
    ]
    rows = {(r.check_type, r.column_name): (r.failures, r.status)
            for r in q.run_checks({"books": books, "ratings": ratings}, checks).collect()}
    assert rows == {
        ("not_null", "isbn"): (2, "error"), ("not_null", "band"): (1, "warn"), ("expression", "year"): (1, "error"),
        ("unique", "isbn"): (1, "error"), ("accepted_values", "band"): (1, "error"),
        ("relationships", "isbn"): (2, "warn"), ("unique", "year"): (0, "pass"),
    }
