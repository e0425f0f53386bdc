import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_the_columns_and_drop_copies(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
    texts = docs.agg(F.count("*"), F.countDistinct("text")).first()
    assert texts[0] == texts[1] > 0
