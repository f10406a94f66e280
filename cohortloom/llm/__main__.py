"""Run a corpus operator on a data directory using its production settings."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from cohortloom.llm import queries
from cohortloom.session import build_session, configure_shuffle_partitions
from cohortloom.storage import size_in_bytes


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show or save the result. Token shards require `--out` to persist after the job ends."""
    parser = ArgumentParser(prog="cohortloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.splitlines()[0], description=query.__doc__
            )
            subparser.add_argument(
                "data_dir", help="folder with the tables, each as NAME.parquet"
            )
            subparser.add_argument(
                "--save", help="write the whole result to this new Parquet folder"
            )
            if "out" in inspect.signature(query).parameters:
                subparser.add_argument(
                    "--out", required=True, help="new folder for the job's files"
                )
            subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    save_path = options.pop("save")

    spark = build_session("cohortloom")
    configure_shuffle_partitions(spark, size_in_bytes(spark, options["data_dir"]))
    result_df = query(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
