"""Bagged random-forest ensemble for binary classification.

Each member is a ``pyspark.ml`` random forest trained on its own bootstrap
sample; the ensemble is a ``PipelineModel`` whose stages each add one 0/1
vote column, and the prediction is a hard majority of the votes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import with_positions
from tessera.sources.points import N_FEATURES

# Forest settings: 15 trees, Gini impurity, depth 5, 50 bins, square-root
# feature subsets per node, all features continuous.
FOREST_PARAMS = dict(numTrees=15, maxDepth=5, maxBins=50, impurity="gini", featureSubsetStrategy="sqrt")
N_MEMBERS = 3
SAMPLE_FRACTION = 0.5
VECTOR_COL = "_features_vec"


def vote_columns(n: int = N_MEMBERS) -> list[str]:
    return [f"vote_{i + 1}" for i in range(n)]


def with_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn(VECTOR_COL, array_to_vector(F.col("features")))


def bootstrap_sample(df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0) -> DataFrame:
    """Sample with replacement: each row appears a Poisson(``fraction``)
    number of times. Same seed, order and partitioning give the same rows."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)


def forest(seed: int, prediction_col: str = "prediction", **changed) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=VECTOR_COL, labelCol="label", predictionCol=prediction_col, seed=seed, **(FOREST_PARAMS | changed)
    )


def train_forest(df: DataFrame, seed: int = 0, prediction_col: str = "prediction", **changed) -> RandomForestClassificationModel:
    """One forest on labelled rows (features, label); ``changed`` replaces settings of ``FOREST_PARAMS``."""
    model = forest(seed, prediction_col, **changed).fit(with_vectors(df))
    return model.setRawPredictionCol("").setProbabilityCol("")


def train_ensemble(df: DataFrame, n_members: int = N_MEMBERS, fraction: float = SAMPLE_FRACTION,
                   seed: int = 0) -> PipelineModel:
    """Member i is trained with seed ``seed + i`` on its own bootstrap sample.

    The training rows are read once and kept for all members.
    """
    rows = with_vectors(df).persist(StorageLevel.MEMORY_AND_DISK)
    members = []
    for i, col in enumerate(vote_columns(n_members)):
        sample = bootstrap_sample(rows, fraction, seed + i)
        model = forest(seed + i, col).fit(sample)
        members.append(model.setRawPredictionCol("").setProbabilityCol(""))
    rows.unpersist()
    return PipelineModel(stages=members)


def save_ensemble(ensemble: PipelineModel, path: str) -> None:
    ensemble.write().save(path)


def load_ensemble(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def majority(votes: list[Column]) -> Column:
    """1 when more than half of the 0/1 votes are 1, else 0."""
    total = votes[0]
    for v in votes[1:]:
        total = total + v
    return (total * 2 > F.lit(len(votes))).cast("int")


def majority_vote(df: DataFrame, vote_cols: list[str]) -> DataFrame:
    return df.withColumn("prediction", majority([F.col(c).cast("int") for c in vote_cols]))


def member_votes(ensemble: PipelineModel, df: DataFrame) -> DataFrame:
    """Input columns plus one INT vote column per member."""
    scored = ensemble.transform(with_vectors(df)).drop(VECTOR_COL)
    cols = [s.getPredictionCol() for s in ensemble.stages]
    return scored.withColumns({c: F.col(c).cast("int") for c in cols})


def predict(ensemble: PipelineModel, df: DataFrame) -> DataFrame:
    """Input columns plus ``prediction`` INT, the members' majority vote."""
    cols = [s.getPredictionCol() for s in ensemble.stages]
    return majority_vote(member_votes(ensemble, df), cols).drop(*cols)


def accuracy(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: n, n_correct and accuracy_pct (NULL when n is 0)."""
    correct = F.col(prediction).cast("double") == F.col(label)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(correct).alias("n_correct")).select(
        "n", "n_correct", F.try_divide(F.col("n_correct") * F.lit(100.0), F.col("n")).alias("accuracy_pct")
    )


def feature_importance(ensemble: PipelineModel, df: DataFrame, width: int = N_FEATURES) -> DataFrame:
    """How many correct votes the ensemble loses when one feature's values change places between rows.

    Returns feature, n, n_correct, n_correct_shuffled and importance (in
    percentage points, NULL without rows) for each of the ``width`` features.
    Rows are put in an order of hashes and take the values of the row half the
    table away: copies of a row lie side by side, so they get other rows' values.
    """
    rows = with_positions(df.select("features", "label"), [F.xxhash64("features", "label")], start=0)
    n = rows.count()
    other = rows.select(F.pmod(F.col("position") + n // 2, F.lit(max(n, 1))).alias("position"), F.col("features").alias("other"))
    # feature -1 stands for the unchanged row
    changed = rows.join(other, "position").withColumn("feature", F.explode(F.sequence(F.lit(-1), F.lit(width - 1)))).withColumn(
        "features", F.transform("features", lambda value, i: F.when(i == F.col("feature"), F.get("other", i)).otherwise(value)),
    )
    scored = predict(ensemble, changed.select("feature", "features", "label"))
    correct = {r["feature"]: r["n"] for r in scored.groupBy("feature").agg(F.count_if(F.col("prediction") == F.col("label")).alias("n")).collect()}
    whole = correct.get(-1, 0)
    lost = [(i, n, whole, correct.get(i, 0), 100 * (whole - correct.get(i, 0)) / n if n else None) for i in range(width)]
    return df.sparkSession.createDataFrame(lost, "feature int, n bigint, n_correct bigint, n_correct_shuffled bigint, importance double")


def cross_validated(df: DataFrame, candidates: list[tuple[int, int]], folds: int = 5) -> DataFrame:
    """(max_depth, n_trees, n, n_correct, accuracy_pct, chosen) for each candidate pair of depth and tree count.

    Folds are remainders of ``point_id``, so copies of a row share one. Each fold
    is predicted by forests trained on the others, in one pass for all candidates.
    The most correct predictions win, then the smaller depth, then fewer trees.
    """
    rows = with_vectors(df).withColumn("fold", F.pmod("point_id", F.lit(folds))).persist(StorageLevel.MEMORY_AND_DISK)
    names = [f"candidate_{i}" for i in range(len(candidates))]
    estimator = forest(0)
    settings = [
        {estimator.maxDepth: depth, estimator.numTrees: trees, estimator.predictionCol: name} for (depth, trees), name in zip(candidates, names)
    ]
    n, correct = 0, [0] * len(candidates)
    for fold in [r["fold"] for r in rows.select("fold").distinct().collect()]:
        models = estimator.fit(rows.where(F.col("fold") != fold), settings)
        scored = PipelineModel([m.setRawPredictionCol("").setProbabilityCol("") for m in models]).transform(rows.where(F.col("fold") == fold))
        counts = scored.agg(F.count("*"), *(F.count_if(F.col(name) == F.col("label")) for name in names)).first()
        n += counts[0]
        correct = [a + b for a, b in zip(correct, counts[1:])]
    rows.unpersist()
    best = min(range(len(candidates)), key=lambda i: (-correct[i], candidates[i]))
    return df.sparkSession.createDataFrame(
        [(*pair, n, right, 100.0 * right / n if n else None, i == best) for i, (pair, right) in enumerate(zip(candidates, correct))],
        "max_depth int, n_trees int, n bigint, n_correct bigint, accuracy_pct double, chosen boolean",
    )
