"""Checking the models again after ratings changed, on the changed ratings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root
from bookflow.operators import quality as q
from bookflow.plans.build import MODEL_INPUTS, ModelSet
from bookflow.plans.pipeline import catalogue_checks
from bookflow.plans.updates import merge_winners, ratings_as_merge_target, staged_from_merged, valid_updates, winners
from bookflow.sources.sinks import write_table

# Tables with the failures of both states.
BEFORE_TABLE, AFTER_TABLE = "check_failures", "check_failures_after_updates"


def depends_on(model: str, source: str) -> bool:
    """Whether ``model`` is ``source`` or is built from it."""
    return model == source or any(depends_on(parent, source) for parent in MODEL_INPUTS[model])


def _counts(models: ModelSet, checks: list[q.Check]) -> DataFrame:
    # Ratings are matched with their books and readers once, not once per check of what follows from them.
    models = models.with_models(int_ratings=models.int_ratings.checkpoint())
    needed = {c.model for c in checks} | {c.parent for c in checks if c.parent}
    return q.failing_rows({name: models.model(name) for name in needed}, checks)


def changed_ratings(models: ModelSet, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged ratings that applying ``updates`` removes, and those that it adds."""
    target, won = ratings_as_merge_target(models.clean_ratings), winners(valid_updates(updates)).checkpoint()
    isbn = F.col("isbn_key")
    removed = models.stg_ratings.join(won.select("user_id", isbn.alias("isbn")), ["user_id", "isbn"], "left_semi")
    added = merge_winners(target.limit(0), won)
    return removed, staged_from_merged(added, models.as_of)


def recheck_after_updates(spark: SparkSession, models: ModelSet, updates: DataFrame) -> DataFrame:
    """All declared checks before and after merging ``updates`` into the ratings.

    The first state is checked in full. Failures of ratings add up over rows, so the second
    state's are the first's less those of the ratings that the updates remove, plus those of the
    ratings they add; nothing else is checked again. Failures of both states are stored.
    """
    checkpoint_root(spark)
    checks = catalogue_checks(models.as_of)
    # Read by the checks of both states.
    models = models.with_models(stg_books=models.stg_books.checkpoint(), stg_users=models.stg_users.checkpoint(),
                                stg_ratings=models.stg_ratings.checkpoint())
    models = models.with_models(int_books=models.int_books.checkpoint())
    again = [c for c in checks if depends_on(c.model, "stg_ratings")]
    for c in again:
        if c.check_type == "unique" or (c.parent and depends_on(c.parent, "stg_ratings")):
            raise ValueError(f"failures of {c.check_type} on {c.model}.{c.column} do not add up over its rows")

    write_table(_counts(models, checks), BEFORE_TABLE)
    before = spark.table(BEFORE_TABLE)
    removed, added = (_counts(models.with_models(stg_ratings=part.checkpoint()), again) for part in changed_ratings(models, updates))
    after = before.unionByName(added).unionByName(removed.withColumn("rows", -F.col("rows")))
    write_table(after.groupBy(*q.CHECK_COLUMNS, "value").agg(F.sum("rows").alias("rows")), AFTER_TABLE)

    first = q.failures(before).withColumnRenamed("failures", "failures_before")
    second = q.failures(spark.table(AFTER_TABLE)).withColumnRenamed("failures", "failures_after")
    return first.join(second, q.CHECK_COLUMNS).select(
        *q.CHECK_COLUMNS, "failures_before", "failures_after",
        F.when(F.col("failures_after") == 0, "pass").otherwise(F.col("severity")).alias("status"),
        (F.col("failures_after") > F.col("failures_before")).alias("worse"))
