"""Classification jobs over a folder of tables holding ``train_points``,
``holdout_points`` and ``score_points``."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import classify as c
from tessera.operators import drift
from tessera.sources import reports
from tessera.sources.points import read_labelled_points, read_points, read_unlabelled_points, unusable
from tessera.session import new_run_dir, table_path

# (depth, trees) of the forests that forest_selection compares
FOREST_CANDIDATES = [(3, 15), (3, 50), (5, 15), (5, 50), (10, 15), (10, 50)]
TRAIN, HOLDOUT, SCORE = "train_points", "holdout_points", "score_points"


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of train_points."""
    return read_labelled_points(spark, table_path(data_dir, TRAIN))


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of holdout_points."""
    return read_labelled_points(spark, table_path(data_dir, HOLDOUT))


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of score_points."""
    return read_unlabelled_points(spark, table_path(data_dir, SCORE))


def train_validate_job(spark: SparkSession, train_path: str, holdout_path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Fit the ensemble, save it to ``out_dir/model``, and write its holdout
    accuracy as a one-number text file. Unusable rows of both inputs are
    counted by reason in ``out_dir/rejected``. ``fmt`` is 'parquet' or 'csv'
    (lines without a header, the label last)."""
    inputs = ((TRAIN, train_path), (HOLDOUT, holdout_path))
    rows = [read_points(spark, path, fmt).withColumn("input", F.lit(name)) for name, path in inputs]
    unusable(rows[0].union(rows[1])).groupBy("input", "reason").count().write.parquet(f"{out_dir}/rejected")
    ensemble = c.train_ensemble(read_labelled_points(spark, train_path, fmt))
    c.save_ensemble(ensemble, f"{out_dir}/model")
    result = c.accuracy(c.predict(ensemble, read_labelled_points(spark, holdout_path, fmt)))
    result.write.parquet(f"{out_dir}/accuracy_table")
    result = spark.read.parquet(f"{out_dir}/accuracy_table")
    reports.write_ordered(result, F.col("accuracy_pct").cast("string"), "n", f"{out_dir}/accuracy")
    return result


def ensemble_train_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job: fit, save, and report holdout accuracy."""
    return train_validate_job(
        spark, table_path(data_dir, TRAIN), table_path(data_dir, HOLDOUT), new_run_dir(spark, "ensemble")
    )


def trained_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Trains and saves an ensemble in a new folder; returns the model folder."""
    out = new_run_dir(spark, "ensemble")
    train_validate_job(spark, table_path(data_dir, TRAIN), table_path(data_dir, HOLDOUT), out)
    return f"{out}/model"


def batch_predict_job(spark: SparkSession, model_dir: str, score_path: str, out_dir: str,
                      fmt: str = "parquet", id_field: int | None = None) -> DataFrame:
    """Score rows with a saved ensemble (loaded, not retrained) and write one
    0/1 per line, in point_id order. For CSV lines, ``id_field`` numbers the
    field that holds the row id."""
    ensemble = c.load_ensemble(model_dir)
    scored = c.predict(ensemble, read_unlabelled_points(spark, score_path, fmt, id_field=id_field)).select("point_id", "prediction")
    scored.write.parquet(f"{out_dir}/predictions_table")
    scored = spark.read.parquet(f"{out_dir}/predictions_table")
    # one 0/1 per line in point_id order, as ordered part files
    reports.write_ordered_parts(scored, F.col("prediction").cast("string"), "point_id", f"{out_dir}/predictions")
    return scored


def train_score_job(spark: SparkSession, train_path: str, holdout_path: str, score_path: str, out_dir: str,
                    fmt: str = "csv", id_field: int | None = -1) -> DataFrame:
    """Train, save and validate an ensemble, then score new rows with the saved one.

    Unusable rows of all inputs are counted by reason, in ``out_dir/training/rejected``
    and ``out_dir/rejected``.
    """
    train_validate_job(spark, train_path, holdout_path, f"{out_dir}/training", fmt)
    unusable(read_points(spark, score_path, fmt, False, id_field)).groupBy("reason").count().write.parquet(f"{out_dir}/rejected")
    return batch_predict_job(spark, f"{out_dir}/training/model", score_path, f"{out_dir}/scoring", fmt, id_field)


def ensemble_batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole scoring job: train and save a model, then score with the reloaded one."""
    model_dir = trained_model_dir(spark, data_dir)
    return batch_predict_job(spark, model_dir, table_path(data_dir, SCORE), new_run_dir(spark, "batch_predict"))


def check_points_job(spark: SparkSession, path: str, out_dir: str, labelled: bool = True) -> DataFrame:
    """Usable feature rows of ``path``; the others are written to
    ``out_dir/rejected`` with their reason."""
    schema = "point_id bigint, features array<double>" + (", label double" if labelled else "")
    unusable(spark.read.schema(schema).parquet(path)).write.parquet(f"{out_dir}/rejected")
    return read_labelled_points(spark, path) if labelled else read_unlabelled_points(spark, path)


def read_labelled_points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable training rows; the others set aside with a reason."""
    return check_points_job(spark, table_path(data_dir, TRAIN), new_run_dir(spark, "read_labelled_points"))


def read_unlabelled_points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows to score; the others set aside with a reason."""
    return check_points_job(spark, table_path(data_dir, SCORE), new_run_dir(spark, "read_unlabelled_points"), False)


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A with-replacement sample of about half the training rows (seed 0)."""
    return c.bootstrap_sample(training_rows(spark, data_dir), 0.5, 0)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions of one forest trained on all training rows."""
    model = c.train_forest(training_rows(spark, data_dir), seed=0)
    scored = model.transform(c.with_vectors(holdout_rows(spark, data_dir)))
    return scored.select("point_id", "label", F.col("prediction").cast("int").alias("prediction"))


def train_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's vote on the holdout rows."""
    ensemble = c.train_ensemble(training_rows(spark, data_dir))
    return c.member_votes(ensemble, holdout_rows(spark, data_dir)).select("point_id", "label", *c.vote_columns())


def save_load_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes of an ensemble before saving and after reloading it."""
    ensemble = c.train_ensemble(training_rows(spark, data_dir))
    path = f"{new_run_dir(spark, 'ensemble')}/model"
    c.save_ensemble(ensemble, path)
    reloaded = c.load_ensemble(path)
    holdout = holdout_rows(spark, data_dir).select("point_id", "features")
    before = c.predict(ensemble, holdout).withColumnRenamed("prediction", "prediction_before")
    both = c.predict(reloaded, before).withColumnRenamed("prediction", "prediction_after")
    return both.select("point_id", "prediction_before", "prediction_after")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows with every input column and the ensemble's vote."""
    ensemble = c.train_ensemble(training_rows(spark, data_dir))
    return c.predict(ensemble, score_rows(spark, data_dir)).select("point_id", "features", "prediction")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the distribution of each feature has moved between the training rows and the rows to score."""
    return drift.distribution_drift(training_rows(spark, data_dir), score_rows(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much holdout accuracy the trained ensemble owes to each feature."""
    return c.feature_importance(c.train_ensemble(training_rows(spark, data_dir)), holdout_rows(spark, data_dir))


def forest_selection_job(spark: SparkSession, train_path: str, holdout_path: str, out_dir: str, fmt: str = "parquet",
                         candidates: list[tuple[int, int]] = FOREST_CANDIDATES) -> DataFrame:
    """Choose a forest's depth and size by cross-validation, then fit it on all training rows.

    Saves the forest to ``out_dir/model`` and writes its holdout accuracy as a
    one-number text file.
    """
    train = read_labelled_points(spark, train_path, fmt)
    result = c.cross_validated(train, candidates)
    chosen = result.where("chosen").first()
    model = PipelineModel([c.train_forest(train, 0, "vote_1", maxDepth=chosen["max_depth"], numTrees=chosen["n_trees"])])
    c.save_ensemble(model, f"{out_dir}/model")
    right = c.accuracy(c.predict(c.load_ensemble(f"{out_dir}/model"), read_labelled_points(spark, holdout_path, fmt)))
    reports.write_ordered(right, F.col("accuracy_pct").cast("string"), "n", f"{out_dir}/accuracy")
    return result


def forest_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of six forest settings over five folds; the best is fitted and saved."""
    return forest_selection_job(spark, table_path(data_dir, TRAIN), table_path(data_dir, HOLDOUT), new_run_dir(spark, "forest_selection"))
