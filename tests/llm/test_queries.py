"""Tests that run the corpus jobs against data directories. The edge-case texts are synthetic."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallygate.llm import __main__ as command_line
from tallygate.llm import queries, sql
from tests.support import assert_matches_sql, assert_rows

EDGE_CASE_ROWS = {
    "documents": [
        (1, None, None),
        (2, "", "a"),
        (3, "Short ITEM!", "a"),
        (4, "a short item, MIT license", None),
    ],
    "benchmark": [(10, "short item"), (9, "item"), (9, "item"), (8, None)],
    "labels": [(1, None, 0), (2, 0, None), (3, 1, 1), (7, 1, 1)],
    "embeddings": [
        (0, [0.5, -0.1]),
        (1, [0.2, 0.2]),
        (2, [0.2, 0.2]),
        (100, None),
        (3, [None, 1]),
        (4, [math.inf, 0]),
    ],
}
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def write_data_folder(folder, tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", ["benchmark_contamination", "nearest_embeddings"])
def test_results_match_reference_sql(spark, small_dir, tmp_path, name, tables):
    data_dir = (
        small_dir if tables == "sample" else write_data_folder(tmp_path, EDGE_CASE_ROWS)
    )
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), getattr(sql, name.upper()), data_dir
    )


@pytest.mark.parametrize("name", command_line.JOBS)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert (
        command_line.JOBS[name](spark, write_data_folder(tmp_path, {})).collect() == []
    )


def test_cli_publishes_result_or_reports_missing_table(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    arguments = [
        "license_report",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    with pytest.raises(SystemExit, match="1"):
        command_line.main(arguments)
    assert "has no table documents.parquet" in capsys.readouterr().err

    write_data_folder(tmp_path, EDGE_CASE_ROWS)
    command_line.main(arguments)
    labels_df = spark.read.parquet(capsys.readouterr().out.strip()).select(
        "doc_id", "first_word", "labels"
    )
    assert_rows(labels_df, [(1, None, ""), (2, None, ""), (3, None, ""), (4, 3, "mit")])
