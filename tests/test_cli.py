"""The command-line entry runs any job over a folder of tables."""

from __future__ import annotations

import pytest

from adrecs.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert {"top_ctr", "refresh_models", "history_nested", "stream_top_ctr", "refresh_preview"} <= set(names)
    assert not {"latest_traffic_day", "lookup_day"} & set(names)


def test_runs_a_job_into_a_folder(spark, data_dir, scratch):
    main(["advertisers_count", f"{data_dir}/sf0.001", "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").first().advertisers_count > 0


def test_daily_job_on_named_tables(spark, data_dir, scratch):
    job = ["refresh_stored_tables", f"{data_dir}/sf0.001", "--ctr-table", f"{scratch}/ctr", "--products-table", f"{scratch}/products"]
    with pytest.raises(SystemExit):
        main(job)
    main([*job, "--run-dir", f"{scratch}/run", "--show", "1"])
    assert spark.read.parquet(f"{scratch}/ctr").count() > 0
    assert spark.read.parquet(f"{scratch}/products").count() > 0
