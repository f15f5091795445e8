"""Run one corpus job on a folder of Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from entreposto.llm import jobs
from entreposto.session import build_session

JOBS = (
    jobs.main_texts,
    jobs.archive_round_trip,
    jobs.toxicity_scores,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.source_mix,
    jobs.packed_sequences,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, master, output = (options.pop(name) for name in ("job", "master", "output"))
    result = job(build_session(master), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m entreposto.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--corpus", dest="folder", required=True, help="folder of the tables"
        )
        command.add_argument(
            "--output", help="a new folder for the result; else it is shown"
        )
        command.add_argument(
            "--master", help="by default the one given to spark-submit"
        )
        if job is jobs.exact_duplicates:
            command.add_argument(
                "--index", help="folder of the digests of earlier batches"
            )
        if job is jobs.archive_round_trip:
            command.add_argument(
                "--path", help="a new folder in which to keep the archives"
            )
    return parser
