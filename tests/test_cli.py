"""End-to-end CLI tests, from raw input files to reports."""

import inspect

import pytest
from farmgate.cli import QUERIES, main
from farmgate.sources.reports import read_report
from tests.build import frame, raw_json, write_files
from tests.compare import texts


def test_pipeline_loads_raw_files_into_queryable_warehouse(spark, tmp_path, capsys):
    lake_args = ["--lake", str(tmp_path / "lake"), "--raw", str(tmp_path / "inbox")]
    records = [
        ("Soja", "Vila - MT", "1/2/2024", "R$ 10,00"),
        ("soja", "Vila - MT", "2/2024", 20),
    ]
    write_files(str(tmp_path / "inbox"), {"a.json": raw_json(*records)})

    main(["transform", *lake_args, "--run-time", "2024-03-01T02:00:00"])
    main(["load", *lake_args, "--snapshot", "20240301_020000"])
    main(["compact", "quotes", *lake_args])
    main(
        [
            "sql",
            "SELECT name, state FROM dim_region",
            *lake_args,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    main(["report", *lake_args, "--as-of", "2024-12-31"])
    filter_args = [
        "--region",
        "VILA - MT",
        "--start",
        "2024-02-01",
        "--min-price",
        "10.01",
    ]
    main(["lookup", *lake_args, *filter_args, "--output", str(tmp_path / "found")])

    assert texts(spark.read.parquet(str(tmp_path / "found")), "price") == [("20.00",)]
    assert texts(spark.read.parquet(str(tmp_path / "out"))) == [("VILA", "MT")]
    monthly_df = read_report(
        spark, str(tmp_path / "lake/reports/standing/monthly_change")
    )
    assert texts(monthly_df) == [("soja", "2024-02-01", "15.00", "2", None, None)]
    assert "|soja|2|1|15.00|10.00|20.00|" in capsys.readouterr().out.replace(" ", "")


def test_unknown_snapshot_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no complete snapshot 'yesterday'"):
        main(["load", "--lake", str(tmp_path), "--snapshot", "yesterday"])


def test_query_is_run_by_name(data_dir, capsys):
    main(["query", "headline_metrics", "--data", data_dir])
    assert "n_products" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "read_input", "--data", data_dir])


def test_every_query_has_standard_signature_and_docstring():
    for query in QUERIES.values():
        assert (
            list(inspect.signature(query).parameters) == ["spark", "data_dir"]
            and query.__doc__
        )
