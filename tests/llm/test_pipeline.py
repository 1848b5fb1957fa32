import random

import pytest

import corpus_pipeline
from tallygate.llm import queries
from tallygate.llm.corpus import read_table
from tallygate.llm.decontamination import measure_contamination
from tallygate.llm.simhash import find_near_duplicate_groups
from tallygate.sources.folders import list_folder, materialize, get_shared_root
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_file_mtimes

SCHEMA = "doc_id bigint, text string, source string"
STAGES = dict(corpus_pipeline.STAGES)


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_consumes_previous_stage_output(spark, medium_dir, tmp_path):
    corpus_pipeline.run_with_checkpoints(spark, medium_dir, str(tmp_path))
    initial_mtimes = get_file_mtimes(tmp_path)
    corpus_pipeline.run_with_checkpoints(spark, medium_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == initial_mtimes

    tables = [read_table(spark, medium_dir, "documents")]
    tables += [spark.read.parquet(f"{tmp_path}/{name}") for name in STAGES]
    raw_df, non_toxic_df, trimmed_df, deduplicated_df, decontaminated_df, mixed_df = (
        tables
    )
    assert all(table.dtypes == raw_df.dtypes for table in tables[:-1])

    assert (
        ids(non_toxic_df)
        == ids(queries.toxicity_scores(spark, medium_dir).filter("predicted = 0"))
        < ids(raw_df)
    )
    assert (
        ids(trimmed_df) < ids(non_toxic_df)
        and not trimmed_df.exceptAll(non_toxic_df).isEmpty()
    )
    assert ids(deduplicated_df) == ids(
        find_near_duplicate_groups(trimmed_df).filter("doc_id = component_id")
    )
    report_df = measure_contamination(
        deduplicated_df, read_table(spark, medium_dir, "benchmark")
    )
    assert (
        ids(decontaminated_df)
        == ids(report_df.filter("NOT contaminated"))
        < ids(deduplicated_df)
    )
    assert (
        mixed_df.drop("copy_no").subtract(decontaminated_df).isEmpty()
        and not mixed_df.filter("copy_no > 0").isEmpty()
    )

    folder_count = len(list_folder(spark, get_shared_root(spark)))
    assert_rows(corpus_pipeline.run(spark, medium_dir), mixed_df)
    assert len(list_folder(spark, get_shared_root(spark))) == folder_count + 1


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, small_dir, name):
    long_text = generate_text(random.Random(11), 100_000)
    docs = [
        (1, None, None),
        (2, "", None),
        (None, "w1", None),
        *[(3, "w2", None)] * 2,
        (4, long_text, None),
    ]
    result_df = STAGES[name](
        spark, with_conflicting_columns(spark.createDataFrame(docs, SCHEMA)), small_dir
    )
    expected_docs = (
        [docs[i] for i in (0, 2, 3, 5)] if name == "simhash_near_dedup" else docs
    )
    assert_rows(
        materialize(result_df).drop("copy_no"),
        [(*row, *CONFLICTING_COLUMNS) for row in expected_docs],
    )
    assert materialize(
        STAGES[name](spark, spark.createDataFrame([], SCHEMA), small_dir)
    ).isEmpty()
