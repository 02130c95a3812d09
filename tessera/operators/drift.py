"""Comparing the distributions of features in two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import with_running_totals


def distribution_drift(train: DataFrame, score: DataFrame) -> DataFrame:
    """(feature, drift, train_mean, score_mean) for each place in ``features``.

    ``drift`` is the two-sample Kolmogorov-Smirnov statistic, the widest gap
    between the shares of values up to the same number. Values are counted
    first and then added up in their order over many tasks, so the result is
    exact. It is NULL where one side has no rows.
    """
    sides = train.select("features", F.lit(1).alias("train")).unionByName(score.select("features", F.lit(0).alias("train")))
    values = sides.select("train", F.posexplode("features").alias("feature", "value"))
    counts = values.groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum(1 - F.col("train")).alias("score"))
    summed = with_running_totals(counts, ["feature"], ["value"], {"train_upto": "train", "score_upto": "score"})
    totals = values.groupBy("feature").agg(
        F.sum("train").alias("n_train"), F.sum(1 - F.col("train")).alias("n_score"),
        F.avg(F.when(F.col("train") == 1, F.col("value"))).alias("train_mean"), F.avg(F.when(F.col("train") == 0, F.col("value"))).alias("score_mean"),
    )
    gap = F.abs(F.try_divide("train_upto", "n_train") - F.try_divide("score_upto", "n_score"))
    # one row a feature, whatever the number of rows
    return summed.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.max(gap).alias("drift"), F.first("train_mean").alias("train_mean"), F.first("score_mean").alias("score_mean"),
    )


FEATURE_DRIFT_SQL = """
WITH usable AS (
  SELECT features, side FROM (SELECT features, 1 AS side FROM train_points UNION ALL SELECT features, 0 FROM score_points)
  WHERE len(features) = 20 AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))
),
long AS (SELECT side, unnest(range(20)) AS feature, unnest(features) AS value FROM usable),
shares AS (
  SELECT feature, value,
         sum(sum(side)) OVER upto / sum(sum(side)) OVER whole AS train, sum(sum(1 - side)) OVER upto / sum(sum(1 - side)) OVER whole AS score
  FROM long GROUP BY feature, value WINDOW upto AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
)
SELECT CAST(feature AS INTEGER) AS feature, drift, train_mean, score_mean
FROM (SELECT feature, max(abs(train - score)) AS drift FROM shares GROUP BY feature)
JOIN (SELECT feature, avg(value) FILTER (WHERE side = 1) AS train_mean, avg(value) FILTER (WHERE side = 0) AS score_mean FROM long GROUP BY feature)
USING (feature)
"""
