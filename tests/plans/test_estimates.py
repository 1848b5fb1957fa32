"""Check that approximate jobs match exact results within their documented tolerances."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from tallygate.plans.estimates import queries, sketches
from tallygate.sources.stored import get_latest_version_path
from tallygate.sources.tables import BARCODES, ORDERS
from tests.support import assert_rows, fetch_rows

SOLD_BARCODES_CLAUSE = (
    "FROM ticket_orders JOIN barcodes USING (order_id) WHERE barcode IS NOT NULL"
)


def close_enough(estimate, truth):
    return (
        estimate == 0 if truth == 0 else abs(estimate - truth) <= max(0.05 * truth, 3)
    )


def test_distinct_counts(spark, data_dir, tmp_path):
    counts_sql = (
        "count(*), count(DISTINCT barcode), count(DISTINCT order_id) FROM barcodes"
    )
    exact_counts = fetch_rows(
        data_dir,
        f"""SELECT 'day', received_at::DATE, {counts_sql} GROUP BY ALL
            UNION ALL SELECT 'month', date_trunc('month', received_at)::DATE, {counts_sql} GROUP BY ALL
            UNION ALL SELECT 'all', NULL, {counts_sql}""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_barcodes(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    assert len(estimates) == len(exact_counts)
    for grain, start, row_count, *distinct_counts in exact_counts:
        assert estimates[grain, start][0] == row_count and all(
            map(close_enough, estimates[grain, start][1:], distinct_counts)
        )

    sketches_df = spark.read.parquet(get_latest_version_path(spark, str(tmp_path)))
    (truth,) = fetch_rows(
        data_dir,
        f"SELECT {counts_sql} WHERE received_at::DATE BETWEEN '2024-02-29' AND '2024-03-09'",
    )
    estimate = sketches.estimate_distinct_between(
        sketches_df, date(2024, 2, 29), date(2024, 3, 9)
    ).first()
    assert all(map(close_enough, estimate, truth))


def assert_heavy_hitters(rows, exact_counts):
    total = sum(exact_counts.values())
    reported_ids = {row.customer_id for row in rows}
    assert {
        customer
        for customer, tickets in exact_counts.items()
        if tickets >= total / 1000
    } <= reported_ids
    for customer, estimate, reported_total in rows:
        assert (
            exact_counts[customer]
            >= total / 2000
            >= abs(estimate - exact_counts[customer])
            and reported_total == total
        )


def test_heavy_hitters(spark, data_dir):
    exact_counts = dict(
        fetch_rows(
            data_dir,
            f"SELECT customer_id, count(*) {SOLD_BARCODES_CLAUSE} AND customer_id IS NOT NULL GROUP BY ALL",
        )
    )
    assert_heavy_hitters(
        queries.approx_top_customers(spark, data_dir).collect(), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    orders = spark.range(600_000).selectExpr(
        "id AS order_id", "if(id % 2 = 0, id, -ceil(sqrt(id))) AS customer_id"
    )
    barcodes = orders.selectExpr(
        "*",
        "explode(sequence(1, if(order_id = 8, 70000, order_id % 3 + 1))) AS barcode",
    )
    exact_counts = dict(
        barcodes.groupBy("customer_id").count().toPandas().to_numpy().tolist()
    )
    assert_heavy_hitters(
        sketches.find_heavy_hitters(orders, barcodes).collect(), exact_counts
    )


def test_quantiles(spark, data_dir):
    sorted_counts = {
        measure: sorted(
            row[0]
            for row in fetch_rows(
                data_dir,
                f"SELECT count(*) {SOLD_BARCODES_CLAUSE} AND {key} NOTNULL GROUP BY {key}",
            )
        )
        for measure, key in (("per_order", "order_id"), ("per_customer", "customer_id"))
    }
    quantiles = queries.approx_ticket_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in quantiles}) == len(quantiles) == 12
    for measure, per_mille, population, tickets in quantiles:
        min_rank = bisect_left(sorted_counts[measure], tickets) + 1
        max_rank = bisect_right(sorted_counts[measure], tickets)
        tolerance = population / 2000 + 1
        assert population == len(sorted_counts[measure]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= population * per_mille / 1000
            <= max_rank + tolerance
        )


def test_membership_screen(spark, data_dir):
    known_barcodes = {
        barcode for (barcode,) in fetch_rows(data_dir, "SELECT barcode FROM barcodes")
    }
    result_df = queries.barcode_membership_screen(spark, data_dir)
    queried_barcodes = fetch_rows(
        data_dir,
        "SELECT DISTINCT barcode FROM barcode_changes WHERE barcode IS NOT NULL",
    )
    assert_rows(result_df.select("barcode"), queried_barcodes)

    membership = dict(result_df.collect())
    assert all(
        membership[barcode] is True for barcode in membership.keys() & known_barcodes
    )
    false_positive_flags = [
        membership[barcode] for barcode in membership.keys() - known_barcodes
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_audit_sample_includes_all_rows_of_sampled_customers(spark, data_dir):
    joined_rows = fetch_rows(
        data_dir,
        """SELECT o.seq, b.seq, customer_id, o.order_id, barcode
           FROM ticket_orders o LEFT JOIN barcodes b USING (order_id) WHERE customer_id IS NOT NULL""",
    )
    sample_df = queries.customer_audit_sample(spark, data_dir)
    sampled_ids = {row.customer_id for row in sample_df.collect()}
    customer_count = len({row[2] for row in joined_rows})
    assert abs(len(sampled_ids) - customer_count / 20) <= customer_count**0.5 + 1
    assert_rows(sample_df, [row for row in joined_rows if row[2] in sampled_ids])

    orders_subset_df = (
        ORDERS.read(spark, data_dir).filter("order_id % 2 = 0").repartition(3)
    )
    assert_rows(
        sketches.audit_sample(orders_subset_df, BARCODES.read(spark, data_dir)),
        sample_df.filter("order_id % 2 = 0"),
    )
