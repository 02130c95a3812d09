import contextlib
import io

from tessera.__main__ import available, main


def test_job_listing():
    jobs = available()
    assert {"station_means", "pagerank", "rank_pages_top_100", "ensemble_train_validate"} <= set(jobs)
    assert "clean_graph" not in jobs and "trained_model_dir" not in jobs
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["--list"]) == 0
    assert "station_means" in out.getvalue()


def test_run_job(spark, small_dir, scratch):
    assert main(["station_means", small_dir, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_conf_needs_key_and_value(small_dir, scratch):
    import pytest

    with pytest.raises(SystemExit):
        main(["station_means", small_dir, f"{scratch}/out", "--conf", "no-equals-sign"])
