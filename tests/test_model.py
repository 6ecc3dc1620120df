"""The points model beats the constant guess on held-out players."""

import datetime
import random

from pyspark.sql import functions as F

from hoopframe.plans import model


def made_up_features(spark):
    # Made-up players whose points follow their own level plus noise, so
    # earlier games carry signal about the next one.
    rng = random.Random(7)
    rows = []
    for p in range(60):
        level, total = rng.uniform(4, 30), 0
        for g in range(30):
            pts = max(0, round(level + rng.gauss(0, 3)))
            before = total / g if g else None
            rows.append((f"player {p}", 2025, datetime.date(2025, 1, g + 1), str(1 + (p + g) % 30), g % 2 == 0, 1.0, before, None, pts))
            total += pts
    return spark.createDataFrame(
        rows,
        "player string, season int, game_date date, opp string, home boolean, Rest double, pts_before double, opp_before double, pts bigint",
    )


def rmse(df, column):
    return df.select(F.sqrt(F.avg(F.pow(F.col(column) - F.col("points"), 2)))).first()[0]


def test_held_out_error_beats_mean(spark):
    preds = model.points_predictions(made_up_features(spark))
    assert preds.filter("points IS NULL").count() == 0
    test = preds.filter(F.col("split") == "test")
    assert test.count() > 0 and preds.filter(F.col("split") == "train").count() > 0
    train_mean = preds.filter(F.col("split") == "train").agg(F.avg("points")).first()[0]
    baseline = rmse(test.withColumn("guess", F.lit(train_mean)), "guess")
    assert rmse(test, "prediction") < 0.8 * baseline


def test_long_breaks_reach_the_model_as_they_are(spark):
    rows = made_up_features(spark).withColumn("Rest", F.lit(45.0))
    assert {r["Rest"] for r in model.model_rows(rows).select("Rest").collect()} == {45.0}
