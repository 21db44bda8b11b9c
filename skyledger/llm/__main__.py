"""Run a predefined corpus plan on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import plans
from skyledger.session import build_session
from skyledger.sources.scratch import scratch_scope

PLANS = (
    plans.quality_verdicts,
    plans.deduplicated_lines,
    plans.near_duplicate_groups,
    plans.document_licenses,
    plans.url_verdicts,
    plans.source_mix,
    plans.shard_manifest,
    plans.packed_sequences,
    plans.nearest_neighbours,
    plans.archived_pages,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected plan, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="the tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="FOLDER", help="a new folder"
        )
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.plan(spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
