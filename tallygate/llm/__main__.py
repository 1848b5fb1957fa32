"""CLI to run a corpus job on a data directory and publish its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallygate.errors import TallygateError
from tallygate.llm import queries
from tallygate.session import build_session
from tallygate.sources.folders import workspace
from tallygate.sources.stored import publish_version

JOBS = {
    "toxicity_scores": queries.toxicity_scores,
    "quality_scores": queries.quality_scores,
    "benchmark_contamination": queries.benchmark_contamination,
    "license_report": queries.license_report,
    "source_mix": queries.source_mix,
    "deduplicated_lines": queries.deduplicated_lines,
    "nearest_embeddings": queries.nearest_embeddings,
    "simhash_groups": queries.simhash_groups,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="folder for the versions of the result"
    )
    options = parser.parse_args(argv)
    spark = build_session()
    try:
        with workspace(spark):
            print(
                publish_version(
                    spark,
                    options.output,
                    JOBS[options.job](spark, options.data).write.parquet,
                )
            )
    except TallygateError as error:
        parser.exit(1, f"{error}\n")


if __name__ == "__main__":
    main()
