import random

from tessera.operators import classify as c
from tessera.plans.classify import forest_selection_job, train_score_job


def made_up_points(n, seed):
    """Rows whose label is whether two of 20 numbers have the same sign."""
    rng = random.Random(seed)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(20)]) for i in range(n)]
    return [(i, f, float((f[3] > 0) == (f[7] > 0))) for i, f in rows]


def test_chosen_forest_is_saved(spark, scratch):
    schema = "point_id long, features array<double>, label double"
    train, holdout = made_up_points(600, 1), made_up_points(200, 2)
    train += [train[0], (900, train[0][1][:5], 1.0), (901, [float("nan")] * 20, 1.0)]
    spark.createDataFrame(train, schema).write.parquet(f"{scratch}/train")
    spark.createDataFrame(holdout, schema).write.parquet(f"{scratch}/holdout")
    found = forest_selection_job(spark, f"{scratch}/train", f"{scratch}/holdout", f"{scratch}/out", candidates=[(1, 2), (6, 15)]).collect()
    assert [(r.max_depth, r.n_trees, r.n, r.chosen) for r in found] == [(1, 2, 601, False), (6, 15, 601, True)]
    assert all(r.accuracy_pct == 100 * r.n_correct / r.n for r in found) and found[1].accuracy_pct > 60
    forest = c.load_ensemble(f"{scratch}/out/model").stages[0]
    assert (forest.getMaxDepth(), forest.getNumTrees) == (6, 15)
    assert 50 < float(spark.read.text(f"{scratch}/out/accuracy").first().value) <= 100


def test_trains_and_scores_csv_lines(spark, scratch):
    for name, rows, last in (("train", made_up_points(800, 1), 2), ("holdout", made_up_points(100, 2), 2), ("score", made_up_points(90, 3), 0)):
        with open(f"{scratch}/{name}.csv", "w") as out:
            out.writelines(",".join(map(str, [*row[1], row[last]])) + "\n" for row in rows)
            out.write("1,2,3\n" + ",".join(["x"] * 21) + "\n")
    with open(f"{scratch}/score.csv", "a") as out:  # a line without its first number
        out.write(",".join(["0.5"] * 19 + ["777"]) + "\n")
    found = train_score_job(spark, *(f"{scratch}/{name}.csv" for name in ("train", "holdout", "score")), f"{scratch}/job")
    assert sorted(r.point_id for r in found.collect()) == list(range(90))
    assert {r.prediction for r in found.collect()} == {0, 1}
    assert spark.read.parquet(f"{scratch}/job/rejected").agg({"count": "sum"}).first()[0] == 3
    assert spark.read.parquet(f"{scratch}/job/training/rejected").agg({"count": "sum"}).first()[0] == 4


def test_features_that_decide_are_important(spark):
    schema = "point_id long, features array<double>, label double"

    def table(n, seed):
        return spark.createDataFrame([(i, [*f[:19], 4.0], label) for i, f, label in made_up_points(n, seed)], schema)

    ensemble, holdout = c.train_ensemble(table(1500, 1)), table(300, 2).union(table(1, 3)).union(table(1, 3))
    found = c.feature_importance(ensemble, holdout).collect()
    right = c.accuracy(c.predict(ensemble, holdout)).first()
    assert [r.feature for r in found] == list(range(20))
    assert {(r.n, r.n_correct) for r in found} == {(302, right.n_correct)}
    assert all(r.importance == 100 * (r.n_correct - r.n_correct_shuffled) / r.n for r in found) and found[19].importance == 0
    assert {r.feature for r in sorted(found, key=lambda r: -r.importance)[:2]} == {3, 7}
    assert [r.importance for r in c.feature_importance(ensemble, holdout.limit(0)).collect()] == [None] * 20
