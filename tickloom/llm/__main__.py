"""Command-line entry point: ``python -m tickloom.llm JOB CORPUS OUTPUT``."""

from argparse import ArgumentParser

from tickloom.llm import queries
from tickloom.session import build_session

_JOBS = [
    queries.quality_scores,
    queries.quality_rules,
    queries.languages,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.token_shards,
    queries.packed_pieces,
    queries.web_archive,
]


def main() -> None:
    parser = ArgumentParser(
        prog="tickloom.llm",
        description="Prepare a text corpus for language-model training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("corpus", help="folder of the corpus's tables")
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args()
    with build_session() as spark:
        args.job(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
