import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import classify as c
from tessera.sources.points import read_labelled_points, read_unlabelled_points, unusable


def test_vote_and_accuracy(spark):
    df = spark.createDataFrame(
        [(0, 0, 0, 0.0), (1, 0, 0, 1.0), (1, 0, 1, 1.0), (1, 1, 1, 1.0)], "vote_1 int, vote_2 int, vote_3 int, label double"
    )
    voted = c.majority_vote(df, c.vote_columns())
    assert [r.prediction for r in voted.collect()] == [0, 0, 1, 1]
    acc = c.accuracy(voted).first()
    assert (acc.n, acc.n_correct, acc.accuracy_pct) == (4, 3, 75.0)
    assert c.accuracy(voted.limit(0)).first().accuracy_pct is None


def test_csv_points(spark, scratch):
    path = f"{scratch}/points.csv"
    with open(path, "w") as f:
        f.write("0.5,2,-1,1\n0.5,nan,-1,0\n1,2,0\n")
    got = read_labelled_points(spark, path, fmt="csv", width=3).collect()
    assert [(list(r.features), r.label) for r in got] == [([0.5, 2.0, -1.0], 1.0)]
    with open(f"{scratch}/score.csv", "w") as f:
        f.write("0.5,2,-1,?\n")
    rows = read_unlabelled_points(spark, f"{scratch}/score.csv", fmt="csv", width=3).collect()
    assert [list(r.features) for r in rows] == [[0.5, 2.0, -1.0]]
    with open(f"{scratch}/score_ids.csv", "w") as f:
        f.write("17,0.5,2,-1,?\n")
    rows = read_unlabelled_points(spark, f"{scratch}/score_ids.csv", fmt="csv", width=3, id_field=0).collect()
    assert [(r.point_id, list(r.features)) for r in rows] == [(17, [0.5, 2.0, -1.0])]


def test_usable_rows(spark):
    rows = [(1, [0.0] * 20, 1.0), (2, [0.0] * 19, 0.0), (3, [float("nan")] + [0.0] * 19, 1.0), (1, [0.0] * 20, 1.0)]
    df = spark.createDataFrame(rows, "point_id bigint, features array<double>, label double")
    assert sorted(r.reason for r in unusable(df).collect()) == ["NaN or missing value", "wrong width"]


def test_bootstrap_is_repeatable(spark):
    df = spark.range(2000).repartition(4)
    a = sorted(r.id for r in c.bootstrap_sample(df, 0.5, 7).collect())
    b = sorted(r.id for r in c.bootstrap_sample(df, 0.5, 7).collect())
    assert a == b
    assert abs(len(a) - 1000) <= 5 * 1000 ** 0.5
    assert len(set(a)) < len(a)


@pytest.fixture(scope="module")
def training(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    train = read_labelled_points(spark, f"{data_dir}/train_points.parquet").coalesce(4)
    holdout = read_labelled_points(spark, f"{data_dir}/holdout_points.parquet").coalesce(2)
    return train, holdout


def test_ensemble_quality_settings_and_reload(spark, training, scratch):
    train, holdout = training
    ensemble = c.train_ensemble(train)
    for i, stage in enumerate(ensemble.stages):
        assert stage.getNumTrees == 15
        assert stage.getOrDefault("maxDepth") == 5 and stage.getOrDefault("maxBins") == 50
        assert stage.getOrDefault("impurity") == "gini" and stage.getOrDefault("seed") == i
    scored = c.predict(ensemble, holdout)
    acc = c.accuracy(scored).first().accuracy_pct
    share = holdout.agg(F.avg("label")).first()[0]
    assert acc >= 100 * max(share, 1 - share) + 10
    c.save_ensemble(ensemble, f"{scratch}/model")
    again = c.predict(c.load_ensemble(f"{scratch}/model"), holdout).select("point_id", F.col("prediction").alias("p2"))
    both = scored.join(again, "point_id")
    assert both.count() >= holdout.count() and both.where("prediction <> p2").count() == 0
    votes = c.member_votes(ensemble, holdout)
    for col in c.vote_columns():
        member_acc = votes.agg(F.avg((F.col(col).cast("double") == F.col("label")).cast("double"))).first()[0]
        assert 100 * member_acc >= 100 * max(share, 1 - share) + 10


def test_bootstrap_keeps_size_and_label_share(spark, training):
    train, _ = training
    n = train.count()
    sample = c.bootstrap_sample(train, 0.5, 0)
    m = sample.count()
    assert abs(m - 0.5 * n) <= 5 * (0.5 * n) ** 0.5
    share = lambda df: df.agg(F.avg("label")).first()[0]
    assert abs(share(sample) - share(train)) <= 0.03
