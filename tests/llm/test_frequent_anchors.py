"""Anchors that occur very often don't meet in one task."""

from pyspark.sql import functions as F

from aquaspark.llm import repeated_text


def test_occurrences_of_a_frequent_anchor_stay_spread(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "MOST_ROWS", 100)
    # Made up: gram 0 stands 800 times, grams 1 to 50 twice, and 100 others once.
    gram = F.when(F.col("id") < 800, 0).when(F.col("id") < 900, 1 + F.col("id") % 50).otherwise(F.col("id"))
    anchors = spark.range(1000).repartition(8, "id").select(
        F.col("id").alias("key"), F.lit(7).alias("anchor"), gram.cast("long").alias("gram"))
    found = repeated_text.repeated_anchors(anchors).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.key, r.anchor, r.many) for r in found) == [(k, 7, k < 800) for k in range(900)]
    often = [r.task for r in found if r.many]
    assert max(often.count(task) for task in set(often)) < 200
