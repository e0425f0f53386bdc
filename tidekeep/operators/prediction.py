"""Learning which policies are likely to fail in a coming retention run.

Each past outcome becomes a training row whose features use only the policy's
configuration and the outcomes of earlier runs: its smoothed failure rate so
far, its failure rate over the last runs, whether the previous run failed and
whether its rules validate today.  A logistic regression (Spark ML, trained
with distributed aggregation) scores the later runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import ts
from .policies import is_failure, validate_rules

FEATURES = ["prior_rate", "recent_rate", "last_failed", "prior_runs_log", "archive_on", "purge_on",
            "rules_invalid"]
RECENT_RUNS = 30


def outcome_features(outcomes: DataFrame, policies: DataFrame, as_of) -> DataFrame:
    """One row per (run_id, policy_id): label, run start and history features."""
    o = outcomes.dropDuplicates(["run_id", "policy_id"]).withColumn("label", is_failure().cast("double"))
    starts = o.groupBy("run_id").agg(F.min("started_at").alias("run_start"))
    o = o.join(starts, "run_id")
    w_all = Window.partitionBy("policy_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    w_recent = Window.partitionBy("policy_id").orderBy("run_id").rowsBetween(-RECENT_RUNS, -1)
    w_prev = Window.partitionBy("policy_id").orderBy("run_id")
    o = o.select(
        "run_id", "policy_id", "label", "run_start",
        F.coalesce(F.sum("label").over(w_all), F.lit(0.0)).alias("prior_failures"),
        F.count(F.lit(1)).over(w_all).alias("prior_runs"),
        F.avg("label").over(w_recent).alias("recent_rate_raw"),
        F.coalesce(F.lag("label").over(w_prev), F.lit(0.0)).alias("last_failed"),
    )
    rules = validate_rules(policies, as_of).select("policy_id", F.col("error_code").isNotNull().cast("double").alias("rules_invalid"))
    conf = policies.select(
        "policy_id",
        F.coalesce(F.col("archive_enabled"), F.lit(False)).cast("double").alias("archive_on"),
        F.coalesce(F.col("purge_enabled"), F.lit(False)).cast("double").alias("purge_on"),
    ).join(rules, "policy_id")
    o = o.join(conf, "policy_id", "left").na.fill(0.0, ["archive_on", "purge_on", "rules_invalid"])
    return o.select(
        "run_id", "policy_id", "label", "run_start",
        ((F.col("prior_failures") + 1.0) / (F.col("prior_runs") + 20.0)).alias("prior_rate"),
        F.coalesce("recent_rate_raw", F.lit(0.05)).alias("recent_rate"),
        "last_failed",
        F.log1p(F.col("prior_runs").cast("double")).alias("prior_runs_log"),
        "archive_on", "purge_on", "rules_invalid",
    )


def predict_failures(outcomes: DataFrame, policies: DataFrame, train_before, as_of) -> DataFrame:
    """p_fail for every outcome of runs starting at or after ``train_before``.

    The model is fitted on outcomes of runs that started before it.
    """
    feats = outcome_features(outcomes, policies, as_of)
    cut = ts(train_before)
    train = feats.where(F.col("run_start") < cut)
    score = feats.where(F.col("run_start") >= cut)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(score)
    return scored.select("run_id", "policy_id", vector_to_array("probability")[1].alias("p_fail"))
