import numpy as np
from pyspark.sql import functions as F
from paddock.operators.history import prior_ranked_starts


def table(spark, winners, others, seed=5):
    x = np.random.default_rng(seed).normal(size=(winners + others, 3))
    rows = [(i, int(i < winners), x[i].tolist()) for i in range(winners + others)]
    return spark.createDataFrame(rows, "_row long, is_winner int, features array<double>")


def test_starts_of_the_last_days_ignore_later_and_older_ones(spark):
    rows = [("2024-01-01", "1", 1, "h", 2), ("2024-06-01", "1", 1, "h", None), ("2024-07-01", "1", 1, "h", 1),
            ("2025-03-01", "1", 1, "h", 4)]
    df = spark.createDataFrame(rows, "d string, meet_code string, race_id int, horse_id string, final_rank int")
    df = df.withColumn("race_date", F.to_date("d"))
    got = prior_ranked_starts(df, 365, "n").orderBy("race_date").collect()
    assert [r["n"] for r in got] == [0, 1, 1, 1]
