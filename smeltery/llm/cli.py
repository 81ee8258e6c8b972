"""Run one corpus job on a folder of Parquet tables and store its result."""

import argparse
from collections.abc import Sequence

from smeltery.llm import jobs
from smeltery.session import build_session

JOBS = (
    jobs.main_texts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.secret_findings,
    jobs.near_duplicate_classes,
    jobs.repeated_passages,
    jobs.embedding_neighbours,
    jobs.source_mix,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv`. Fails without overwriting if the output folder exists."""
    parser = argparse.ArgumentParser(prog="smeltery.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subcommands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subcommands.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "corpus", help="the folder of the corpus's Parquet tables"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.corpus).write.parquet(args.output)
