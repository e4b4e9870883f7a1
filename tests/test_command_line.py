"""Test running jobs from the CLI and the restrictions on their output paths."""

from __future__ import annotations

import json

import pytest

from tests.support import (
    assert_matches_sql_definition,
    list_data_files,
    make_landing_row,
    write_tables,
)
from tillhouse.cli import main
from tillhouse.jobs import JOBS
from tillhouse.sources import filesystem
from tillhouse.sources.scratch import get_shared_root


def test_every_job_has_help_text(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_downstream_job_reads_upstream_output(spark, tmp_path, out, capsys):
    sale = make_landing_row(product_price="2.50", sale_quantity="2")
    rows = [sale | {"product_name": name} for name in ("Ball", "Ball", "Rope")]
    source = write_tables(tmp_path / "in", raw_sales=rows)
    main(["build_star_schema", "--source", source, "--out", out, "--exact-customers"])
    main(["top_products", "--source", out, "--count", "1"])
    stdout = capsys.readouterr().out
    assert "Ball" in stdout and "10.00" in stdout and "Rope" not in stdout


def test_saves_result_and_cleans_up_scratch_tables(spark, awkward_tables, out, caplog):
    main(["unusual_sales", "--source", awkward_tables, "--result", out])
    assert_matches_sql_definition(
        spark.read.parquet(out), awkward_tables, "unusual_sales"
    )
    scratch_paths = [
        record.args[0] for record in caplog.records if record.msg == "Wrote %s"
    ]
    assert scratch_paths and all(
        path.startswith(get_shared_root(spark)) for path in scratch_paths
    )
    assert not any(filesystem.exists(spark, path) for path in scratch_paths)


@pytest.mark.parametrize(
    "job",
    [
        "drop_resent_rows",
        "merge_raw_into_warehouse",
        "repair_star",
        "upsert_dim_product",
    ],
)
def test_no_job_overwrites_its_own_input(spark, tmp_path, job):
    source = write_tables(tmp_path, raw_sales=[make_landing_row()])
    original_files = list_data_files(source)
    with pytest.raises(ValueError, match="its own input"):
        main([job, "--source", source, "--out", f"file://{source}/"])
    assert list_data_files(source) == original_files


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", {}.get)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(spark)
    monkeypatch.setattr(
        spark.conf, "get", {"spark.checkpoint.dir": "hdfs:///shared/"}.get
    )
    assert get_shared_root(spark) == "hdfs:///shared"
