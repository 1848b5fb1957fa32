from pathlib import Path

import pytest

from tallygate import cli
from tallygate.catalog import discover_jobs
from tallygate.sources.stored import get_latest_version_path


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_is_listed_and_documented(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert not [name for name in descriptions if f"`{name}`" not in readme]


def test_reconcile(tmp_path, caplog):
    barcodes_path = tmp_path / "b.csv"
    orders_path = tmp_path / "o.csv"
    args = [
        "reconcile",
        str(barcodes_path),
        str(orders_path),
        "--output",
        str(tmp_path / "out"),
        "--text-barcodes",
    ]
    assert cli.main(args) == 1
    assert "Unable to read file" in caplog.text

    barcodes_path.write_text("barcode,order_id\n007,1\nA,1\n")
    orders_path.write_text("order_id,customer_id\n1,5\n")
    assert cli.main(args) == 0
    (part_file,) = tmp_path.glob("out/o_b_*.csv/part-*")
    assert (
        part_file.read_text() == "customer_id,order_id,barcodes\n5,1,\"['007', 'A']\"\n"
    )


def test_import(tmp_path, caplog):
    (tmp_path / "lists.csv").write_text('customer_id,order_id,barcodes\n5,1,"[9, 8]"\n')
    assert (
        cli.main(
            [
                "import",
                "lists",
                str(tmp_path / "lists.csv"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "2 rows written" in caplog.text


@pytest.mark.parametrize(
    ("job", "has_tables"),
    [("customer_ticket_ranking", False), ("error_log_import", True)],
)
def test_run(spark, small_dir, tmp_path, job, has_tables):
    assert cli.main(["run", job, "--data", small_dir, "--output", str(tmp_path)]) == 0
    assert not spark.read.parquet(
        get_latest_version_path(spark, f"{tmp_path}/result")
    ).isEmpty()
    assert (tmp_path / "tables").exists() == has_tables


@pytest.mark.parametrize("job", ["unused_barcode_count", "stream_duplicate_alerts"])
def test_job_fails_on_missing_input_table(tmp_path, caplog, job):
    assert (
        cli.main(
            [
                "run",
                job,
                "--data",
                str(tmp_path / "nowhere"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "has no table barcodes.parquet" in caplog.text
    assert not (tmp_path / "out").exists()
