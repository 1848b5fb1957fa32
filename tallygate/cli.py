"""CLI to ``reconcile`` or ``import`` CSV files, ``run`` a job on a data directory, or ``list`` the jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallygate.catalog import discover_jobs
from tallygate.errors import TallygateError
from tallygate.plans.customers.imports import import_customers
from tallygate.plans.reconciliation.published import import_lists
from tallygate.plans.reconciliation.run import DUPLICATE_POLICIES, reconcile_files
from tallygate.session import build_session
from tallygate.sources.folders import workspace
from tallygate.sources.stored import publish_version

logger = logging.getLogger("tallygate")

_IMPORTS = {"customers": import_customers, "lists": import_lists}


def _run_reconcile(options: argparse.Namespace) -> None:
    reconcile_files(
        build_session(),
        options.barcodes,
        options.orders,
        options.output,
        options.top_n,
        duplicates=options.duplicates,
        barcode_type="string" if options.text_barcodes else None,
        page_size=options.page_size,
    )


def _run_import(options: argparse.Namespace) -> None:
    imported_df = _IMPORTS[options.what](build_session(), options.path, options.output)
    logger.info("%d rows written to %s", imported_df.count(), options.output)


def _run(options: argparse.Namespace) -> None:
    spark = build_session()
    job = discover_jobs()[options.job]
    takes_output_dir = "output_dir" in inspect.signature(job).parameters
    with workspace(spark):
        result = (
            job(spark, options.data, f"{options.output}/tables")
            if takes_output_dir
            else job(spark, options.data)
        )
        logger.info(
            "Result written to %s",
            publish_version(spark, f"{options.output}/result", result.write.parquet),
        )


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallygate", description="Reconcile ticket orders with their barcodes."
    )
    parser.add_argument(
        "--debug", action="store_true", help="log in more detail and show tracebacks"
    )
    subparsers = parser.add_subparsers(required=True)

    reconcile_parser = subparsers.add_parser(
        "reconcile", help="turn two CSV exports into barcode lists and rejects"
    )
    reconcile_parser.add_argument(
        "barcodes", help="CSV file or folder with barcode and order_id"
    )
    reconcile_parser.add_argument(
        "orders", help="CSV file or folder with order_id and customer_id"
    )
    reconcile_parser.add_argument(
        "--output", default="out", help="output folder (default: %(default)s)"
    )
    reconcile_parser.add_argument(
        "--top-n",
        type=int,
        default=5,
        help="customers to report (default: %(default)s)",
    )
    reconcile_parser.add_argument(
        "--duplicates",
        choices=DUPLICATE_POLICIES,
        default="drop",
        help="what to do with them (default: %(default)s)",
    )
    reconcile_parser.add_argument(
        "--text-barcodes",
        action="store_true",
        help="keep barcodes as text even if all are digits",
    )
    reconcile_parser.add_argument(
        "--page-size", type=int, help="cut lists into rows of this many barcodes"
    )
    reconcile_parser.set_defaults(command=_run_reconcile)

    import_parser = subparsers.add_parser(
        "import",
        help="load the customer list, or a run's published lists, into a table",
    )
    import_parser.add_argument("what", choices=_IMPORTS)
    import_parser.add_argument("path", help="CSV file or folder")
    import_parser.add_argument(
        "--output", required=True, help="folder for the versions of the table"
    )
    import_parser.set_defaults(command=_run_import)

    run_parser = subparsers.add_parser(
        "run", help="run a job over a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="a name from the list command",
    )
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--output", required=True, help="folder for this job's result and stored tables"
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("list", help="name and describe all jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.DEBUG if options.debug else logging.INFO)
    try:
        options.command(options)
    except TallygateError as error:
        logger.error("%s", error, exc_info=options.debug)
        return 1
    return 0
