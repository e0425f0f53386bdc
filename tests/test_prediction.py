from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidekeep.operators.policies import is_failure
from tidekeep.plans.policy_table import policy_predict_failure


def test_failure_scores_rank_later_runs(spark, sf001):
    scores = policy_predict_failure(spark, sf001)
    outcomes = spark.read.parquet(f"{sf001}/run_outcome.parquet").dropDuplicates(["run_id", "policy_id"])
    labeled = scores.join(outcomes.select("run_id", "policy_id", is_failure().cast("double").alias("label")),
                          ["run_id", "policy_id"])
    assert scores.count() == labeled.count()
    assert labeled.where((F.col("p_fail") < 0) | (F.col("p_fail") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_fail", labelCol="label").evaluate(labeled)
    assert auc >= 0.7, auc
