import os

import duckdb
import numpy as np

from tessera.operators.drift import FEATURE_DRIFT_SQL, distribution_drift
from tessera.plans.classify import feature_drift
from tests.util import compare_rows, duck_rows, spark_rows


def test_job_matches_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        if not os.path.exists(f"{data_dir}/score_points.parquet"):
            continue
        con = duckdb.connect()
        for table in ("train_points", "score_points"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
        assert compare_rows(spark_rows(feature_drift(spark, data_dir)), duck_rows(con, FEATURE_DRIFT_SQL)) == "match", folder


def test_equals_the_widest_gap_between_shares(spark):
    rng = np.random.default_rng(1)
    a = np.column_stack([rng.normal(size=400), rng.integers(0, 3, 400), np.zeros(400)])
    b = np.column_stack([rng.normal(0.5, size=300), rng.integers(0, 4, 300), np.zeros(300)])

    def gap(x, y):
        return max(abs((x <= v).mean() - (y <= v).mean()) for v in np.concatenate([x, y]))

    rows = [spark.createDataFrame([(r.tolist(),) for r in m], "features array<double>") for m in (a, b)]
    for one, other in (rows, rows[::-1]):
        found = {r.feature: r.drift for r in distribution_drift(one, other).collect()}
        assert np.allclose([found[i] for i in range(3)], [gap(a[:, i], b[:, i]) for i in range(3)])
