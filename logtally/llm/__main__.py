"""Run a corpus query on a data directory and write its result as Parquet."""

import argparse
import inspect

from logtally.llm import queries
from logtally.session import build_session
from logtally.sources.reports import new_output
from logtally.sources.scratch import temporary_scratch

QUERIES = {
    name: member
    for name, member in vars(queries).items()
    if inspect.getmodule(member) is queries
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m logtally.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet or pages.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args(argv)
    spark = build_session(options.query)
    with temporary_scratch(spark), new_output(spark, options.output) as staging_path:
        QUERIES[options.query](spark, options.data_dir).write.parquet(staging_path)


if __name__ == "__main__":
    main()
