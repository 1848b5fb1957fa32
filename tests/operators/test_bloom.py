from pyspark.sql import functions as F

from tallygate.operators.bloom import BloomFilter
from tests.support import assert_rows, get_file_mtimes


def test_saved_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    count = 400_000
    known_df = spark.range(count).selectExpr("20000000000 + 2 * id AS code")
    BloomFilter.build(known_df, "code").save(str(tmp_path))
    loaded_filter = BloomFilter.load(spark, str(tmp_path))

    assert sum(path.stat().st_size for path in get_file_mtimes(tmp_path)) < 3.3 * count
    assert loaded_filter.screen(known_df, "code").filter("maybe_known").count() == count
    unknown_df = known_df.withColumn("code", F.col("code") + 1)
    assert (
        loaded_filter.screen(unknown_df, "code").filter("maybe_known").count()
        < 0.011 * count
    )


def test_ignores_nulls_and_duplicates(spark):
    df = spark.createDataFrame([("A7",), ("A7",), (None,)], "code string")
    assert_rows(BloomFilter.build(df, "code").screen(df, "code"), [("A7", True)])
    assert_rows(
        BloomFilter.build(df.limit(0), "code").screen(df, "code"), [("A7", False)]
    )
