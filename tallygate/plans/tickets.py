"""Joins and aggregations of orders and barcodes, shared by all jobs.

``orders`` has ``order_id`` and ``customer_id``; ``barcodes`` has ``barcode`` and ``order_id``, where a null
``order_id`` means unused stock. Each order row joins to every barcode row of its order, so duplicate order rows
count the same barcodes again. Unless the individual joined rows are needed, barcodes are pre-aggregated to one
row per order before the join.

Several functions share two parameters. ``within`` lists additional join keys that distinguish separate runs.
``probe`` is a cheap-to-scan DataFrame used for skew detection. It has the same large orders as ``barcodes`` and is
usually the table that ``barcodes`` was derived from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.errors import ConfigError
from tallygate.functions.columns import named, repeated
from tallygate.operators.joins import (
    many_to_many_join,
    require_columns,
    require_compatible_key_types,
    skew_join,
)
from tallygate.operators.ordered import (
    with_window_columns,
    collect_ordered_lists,
    long_row_number,
)
from tallygate.operators.sizing import aggregate_by
from tallygate.operators.validation import (
    NO_BARCODE_RULE,
    Validation,
    drop_null_rows,
    null_rows,
    filter_valid_keys,
)

EXPORT_SORT_KEYS = ("seq",)


def filter_valid_barcodes(barcodes: DataFrame) -> DataFrame:
    """Return the rows whose barcode is not null and occurs exactly once."""
    return filter_valid_keys(barcodes, "barcode")


def assigned_barcodes(barcodes: DataFrame) -> DataFrame:
    """Return the rows that assign a barcode to an order, whether or not that order exists."""
    return barcodes.filter("barcode IS NOT NULL AND order_id IS NOT NULL")


def count_tickets_per_order(
    barcodes: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Count the barcodes per order as ``tickets``. Passing a ``probe`` bounds the size of the aggregation tasks."""
    ticket_count = F.count("*").alias("tickets")
    if probe is None:
        return assigned_barcodes(barcodes).groupBy("order_id").agg(ticket_count)
    return aggregate_by(
        assigned_barcodes(barcodes),
        ["order_id"],
        ticket_count,
        probe=assigned_barcodes(probe),
    )


def get_orders_with_barcodes(
    orders: DataFrame, barcodes: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Return the order rows that have barcodes, with the barcode count as ``tickets``."""
    return skew_join(
        orders, count_tickets_per_order(barcodes, probe), ["order_id"], sized=True
    )


def with_ticket_counts(
    orders: DataFrame, barcodes: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Add the barcode count to every order row as ``tickets``, defaulting to 0."""
    ticket_counts = count_tickets_per_order(barcodes, probe)
    return skew_join(orders, ticket_counts, ["order_id"], "left", sized=True).fillna(
        {"tickets": 0}
    )


def left_join_barcodes(
    orders: DataFrame,
    barcodes: DataFrame,
    within: Sequence[str] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Left join orders to barcodes. An unmatched order row appears once, with null barcode columns.

    Conflicting non-key column names get the suffix ``_right`` on the barcode side.
    """
    join_keys = [*within, "order_id"]
    return many_to_many_join(
        orders,
        _rename_barcode_columns(orders, barcodes, join_keys),
        join_keys,
        "left",
        probe,
    )


def _rename_barcode_columns(
    orders: DataFrame, barcodes: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Validate the join keys and add the suffix ``_right`` to conflicting non-key barcode columns."""
    require_columns(orders, join_keys, "orders")
    require_columns(barcodes, join_keys, "barcodes")
    require_compatible_key_types(orders, barcodes, "order_id")
    conflicting_columns = (
        name
        for name in barcodes.columns
        if name in orders.columns and name not in join_keys
    )
    return barcodes.withColumnsRenamed(
        {name: f"{name}_right" for name in conflicting_columns}
    )


def validate_orders(
    orders: DataFrame,
    barcodes: DataFrame,
    column: str = "barcode",
    within: Sequence[str] = (),
) -> Validation:
    """Split the left join of orders and barcodes into valid rows and rejected rows, where ``column`` is null.

    ``column`` is resolved against the joined schema: a name in both tables refers to the order's column, and with
    ``_right`` to the barcode's. For a barcode column, both unmatched order rows and joined rows with a null in
    that column are rejected, even if the order has other barcodes.
    """
    join_keys = [*within, "order_id"]
    barcodes = _rename_barcode_columns(orders, barcodes, join_keys)
    require_columns(orders.join(barcodes, join_keys), [column], "joined")
    is_order_column = column in orders.columns

    def get_valid_rows() -> DataFrame:
        return drop_null_rows(left_join_barcodes(orders, barcodes, within), column)

    def get_rejected_rows() -> DataFrame:
        if is_order_column:
            return left_join_barcodes(null_rows(orders, column), barcodes, within)
        rows_with_null = null_rows(barcodes, column)
        # Non-null rows are never rejected, so one per order is enough to mark the order as matched.
        non_null_per_order = (
            drop_null_rows(barcodes, column)
            .groupBy(*join_keys)
            .agg(F.first(named(column)).alias(column))
        )
        reduced_barcodes = rows_with_null.unionByName(
            non_null_per_order, allowMissingColumns=True
        )
        return null_rows(
            left_join_barcodes(orders, reduced_barcodes, within, probe=rows_with_null),
            column,
        )

    def get_row_counts() -> DataFrame:
        non_null_count = F.count("*" if is_order_column else named(column))
        counts_per_order = barcodes.groupBy(*join_keys).agg(
            F.count("*").alias("_pairs"), non_null_count.alias("_filled")
        )
        row_count = F.coalesce("_pairs", F.lit(1))
        valid_count = (
            F.when(named(column).isNotNull(), row_count)
            if is_order_column
            else F.col("_filled")
        )
        return skew_join(orders, counts_per_order, join_keys, "left").select(
            row_count.alias("rows"), valid_count.alias("clean")
        )

    return Validation(
        get_valid_rows, get_rejected_rows, get_row_counts, NO_BARCODE_RULE
    )


def sold_barcodes(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Return the joined rows with a non-null barcode. Spark plans this as an inner join."""
    return validate_orders(orders, barcodes).clean


def count_order_claims(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows per customer and order as ``order_rows``."""
    return aggregate_by(
        orders, [*by, "customer_id", "order_id"], F.count("*").alias("order_rows")
    )


def repeat_barcodes_per_order_row() -> Column:
    """Return the ``barcodes`` array with each element repeated ``order_rows`` times."""
    return F.expr(
        "if(order_rows = 1, barcodes, flatten(transform(barcodes, item -> array_repeat(item, int(order_rows)))))"
    )


def order_lists(
    orders: DataFrame,
    barcodes: DataFrame,
    order_by: Sequence[str] = EXPORT_SORT_KEYS,
    within: Sequence[str] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Collect the barcodes into one array per customer and order, omitting orders without barcodes."""
    join_keys = [*within, "order_id"]
    probe = None if probe is None else assigned_barcodes(probe)
    barcode_lists = collect_ordered_lists(
        assigned_barcodes(barcodes), join_keys, "barcode", order_by, "barcodes", probe
    )
    joined = skew_join(
        count_order_claims(orders, within), barcode_lists, join_keys, probe=orders
    )
    return joined.select(
        *within,
        "customer_id",
        "order_id",
        repeat_barcodes_per_order_row().alias("barcodes"),
    )


def validate_page_size(page_size: int) -> None:
    if page_size < 1:
        raise ConfigError(f"A page must hold at least one item, not {page_size}.")


def paginate_order_lists(
    orders: DataFrame,
    barcodes: DataFrame,
    page_size: int,
    order_by: Sequence[str] = EXPORT_SORT_KEYS,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return the result of :func:`order_lists` in pages of at most ``page_size`` entries, for orders of any size.

    Concatenating the pages in ``page_no`` order gives the full list.
    """
    validate_page_size(page_size)
    probe = None if probe is None else assigned_barcodes(probe)
    tickets = assigned_barcodes(barcodes).select("order_id", "barcode", *order_by)
    numbered = with_window_columns(
        tickets, ["order_id"], [*order_by, "barcode"], probe, place=long_row_number()
    )
    pages = numbered.groupBy(
        "order_id", F.expr(f"(place - 1) div {page_size} + 1").alias("page_no")
    ).agg(
        F.sort_array(F.collect_list(F.struct("place", "barcode")))["barcode"].alias(
            "barcodes"
        )
    )
    joined = many_to_many_join(
        count_order_claims(orders),
        pages,
        ["order_id"],
        probe=tickets if probe is None else probe,
    )
    # With n duplicate order rows, a full page expands to exactly n pages, so it can be split without a shuffle.
    entry_count = F.size("barcodes") * F.col("order_rows")
    offset = F.col("piece") * page_size
    positions = F.sequence(offset, F.least(offset + page_size, entry_count) - 1)
    return repeated(joined, F.ceil(entry_count / page_size), "piece").select(
        "customer_id",
        "order_id",
        F.expr("(page_no - 1) * order_rows + piece + 1").alias("page_no"),
        F.transform(
            positions,
            lambda pos: F.get("barcodes", (pos / F.col("order_rows")).cast("int")),
        ).alias("barcodes"),
    )


def collect_barcodes_per_order(
    orders: DataFrame, barcodes: DataFrame, order_by: Sequence[str] = EXPORT_SORT_KEYS
) -> DataFrame:
    """Collect unvalidated barcode arrays, keeping nulls. An order without barcodes gets one null per order row."""
    barcode_lists = collect_ordered_lists(
        drop_null_rows(barcodes, "order_id"),
        ["order_id"],
        "barcode",
        order_by,
        "barcodes",
    )
    joined = skew_join(
        count_order_claims(orders), barcode_lists, ["order_id"], "left", probe=orders
    )
    padded = joined.withColumn("barcodes", F.coalesce("barcodes", F.array(F.lit(None))))
    return padded.select(
        "customer_id", "order_id", repeat_barcodes_per_order_row().alias("barcodes")
    )


def _sum_tickets_per_customer(orders_with_tickets: DataFrame) -> DataFrame:
    return orders_with_tickets.groupBy("customer_id").agg(
        F.sum("tickets").alias("total_barcodes")
    )


def count_barcodes_per_customer(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Return ``total_barcodes`` for every customer with an order. Null customer IDs form a single group."""
    return _sum_tickets_per_customer(with_ticket_counts(orders, barcodes))


def count_barcodes_per_buyer(
    orders: DataFrame, barcodes: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Return ``total_barcodes`` for every customer with at least one barcode."""
    return _sum_tickets_per_customer(get_orders_with_barcodes(orders, barcodes, probe))


def ranking_sort_keys() -> list[Column]:
    """Return the ascending sort keys for all rankings: most barcodes first, then lowest customer ID, nulls last."""
    return [-F.col("total_barcodes"), F.isnull("customer_id"), F.col("customer_id")]


def validate_top_n(top_n: int) -> None:
    if top_n < 0:
        raise ConfigError(
            f"The number of top customers cannot be negative, but is {top_n}."
        )


def get_top_customers(customer_totals: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` customers with their rank as ``place``. Ties at the cutoff do not add rows."""
    validate_top_n(top_n)
    top_totals = customer_totals.orderBy(*ranking_sort_keys()).limit(top_n)
    leaderboard = F.sort_array(
        F.collect_list(F.struct(*ranking_sort_keys(), "total_barcodes"))
    )
    ranked = top_totals.agg(leaderboard.alias("board")).select(
        F.posexplode("board").alias("at", "leader")
    )
    return ranked.selectExpr(
        "at + 1 AS place", "leader.customer_id", "leader.total_barcodes"
    )


def top_customers(orders: DataFrame, barcodes: DataFrame, top_n: int = 5) -> DataFrame:
    return get_top_customers(count_barcodes_per_buyer(orders, barcodes), top_n)


def unused_count(barcodes: DataFrame) -> DataFrame:
    """Return one row with the ``unused_barcodes`` count. Barcodes that reference an unknown order are not unused."""
    return null_rows(barcodes, "order_id").agg(F.count("*").alias("unused_barcodes"))
