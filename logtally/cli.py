"""Run a log or text job from an input path to an output folder.

The exit code is 0 on success, 1 if the job fails and 2 if the arguments are wrong.
"""

import sys
from argparse import SUPPRESS, ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from logtally.catalog import QUERIES
from logtally.plans.ingest.quarantine import split_log
from logtally.plans.ingest.sampling import DEFAULT_FRACTION, sample_clients
from logtally.plans.ingest.sharing import export_log
from logtally.plans.reports import questions
from logtally.plans.reports.combined import write_all_reports
from logtally.plans.text.counts import write_ngram_counts
from logtally.session import build_session, limit_listing_parallelism
from logtally.sources.access_log import parse_log
from logtally.sources.reports import check_output_unused, new_output, write_report
from logtally.sources.scratch import temporary_scratch
from logtally.sources.store import Store
from logtally.sources.text_files import read_lines, stream_lines
from logtally.streaming.totals import stream_daily_status_totals


def write_answer(
    ask: Callable[..., questions.Question],
    spark: SparkSession,
    source: str,
    output: str,
    **options,
):
    """Answer one question about raw log files and write its report."""
    check_output_unused(spark, output)
    question = ask(**options)
    write_report(
        question.in_report_order(question.answer_lines(read_lines(spark, source))),
        output,
    )


def all_reports_from_files(spark: SparkSession, source: str, output: str) -> None:
    """Answer all nine log questions in one pass; run again to finish the reports of a stopped run."""
    write_all_reports(
        parse_log(read_lines(spark, source)), questions.default_report_specs(), output
    )


def char_ngram_counts(spark: SparkSession, source: str, output: str, n: int) -> None:
    """Count every run of n characters in text files."""
    write_ngram_counts(read_lines(spark, source), n, output)


def quarantine_bad_lines(spark: SparkSession, source: str, output: str) -> None:
    """Write the clean lines of log files as a typed table and the bad ones, with a reason, beside it."""
    split_log(parse_log(read_lines(spark, source)), output)


def sample_log_by_client(
    spark: SparkSession, source: str, output: str, **options
) -> None:
    """Write all lines of a repeatable share of the clients as a smaller log."""
    write_report(
        sample_clients(parse_log(read_lines(spark, source)), **options).select("line"),
        output,
    )


def export_shareable_log(
    spark: SparkSession, source: str, output: str, secret_file: str
) -> None:
    """Write the clean lines of log files with aliases for clients and without anything private."""
    _, withheld = export_log(
        parse_log(read_lines(spark, source)), output, Path(secret_file).read_bytes()
    )
    print(f"{withheld} malformed lines were withheld")


def watch_daily_bytes(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> None:
    """Take up new log files from a folder and keep a store of hits and bytes per day and status."""
    stream_daily_status_totals(
        parse_log(stream_lines(spark, source)), Store(spark, output), every
    ).awaitTermination()


def query(spark: SparkSession, source: str, output: str, name: str) -> None:
    """Run any named query on a folder of Parquet tables and write its result as Parquet."""
    with new_output(spark, output) as draft:
        QUERIES[name](spark, source).write.parquet(draft)


def positive_integer(text: str) -> int:
    if not (text.isascii() and text.isdigit() and int(text) >= 1):
        raise ArgumentTypeError(f"must be an integer of at least 1, not {text!r}")
    return int(text)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="logtally", description=__doc__)
    jobs = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def job(function: Callable, run: Callable | None = None) -> ArgumentParser:
        summary = function.__doc__.splitlines()[0]
        command = jobs.add_parser(
            function.__name__,
            help=summary,
            description=summary,
            argument_default=SUPPRESS,
        )
        command.add_argument(
            "source", metavar="INPUT", help="the file, folder or glob to read"
        )
        command.add_argument("output", metavar="OUTPUT", help="the folder to write")
        command.set_defaults(run=run or function)
        return command

    def question(ask: Callable[..., questions.Question]) -> ArgumentParser:
        return job(ask, partial(write_answer, ask))

    def option(command: ArgumentParser, flag: str, default: object, **details) -> None:
        command.add_argument(flag, help=f"default: {default}", **details)

    option(
        question(questions.hits_for_path_prefix), "--prefix", questions.DEFAULT_PREFIX
    )
    option(
        question(questions.hits_for_client),
        "--clients",
        questions.DEFAULT_CLIENT,
        nargs="+",
        metavar="ADDRESS",
    )
    question(questions.hits_by_method)
    question(questions.most_hit_path)
    question(questions.most_active_client)
    option(question(questions.hits_for_status), "--status", questions.DEFAULT_STATUS)
    option(
        question(questions.bytes_on_date),
        "--day",
        questions.DEFAULT_DAY,
        type=date.fromisoformat,
    )
    option(
        question(questions.top_clients_with_bytes),
        "-k",
        questions.DEFAULT_TOP_CLIENTS,
        type=positive_integer,
    )
    with_status = question(questions.bytes_on_date_with_status)
    option(with_status, "--day", questions.DEFAULT_SUCCESS_DAY, type=date.fromisoformat)
    option(with_status, "--status", questions.DEFAULT_SUCCESS_STATUS)
    job(all_reports_from_files)
    job(char_ngram_counts).add_argument(
        "n", metavar="N", type=positive_integer, help="characters per n-gram"
    )
    job(quarantine_bad_lines)
    sample = job(sample_log_by_client)
    option(sample, "--fraction", DEFAULT_FRACTION, type=float)
    option(sample, "--seed", 0, type=int)
    job(export_shareable_log).add_argument(
        "secret_file", metavar="SECRET_FILE", help="the key for the aliases"
    )
    option(
        job(watch_daily_bytes),
        "--every",
        "stop once the files that are there have been read",
        metavar="INTERVAL",
    )
    job(query).add_argument(
        "name", metavar="NAME", choices=sorted(QUERIES), help="one of: %(choices)s"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(arguments))
    run = options.pop("run")
    spark = build_session()
    try:
        with temporary_scratch(spark), limit_listing_parallelism(spark):
            run(spark, **options)
    except (OSError, RuntimeError, ValueError, PySparkException, Py4JError) as error:
        print(f"logtally: {error}", file=sys.stderr)
        return 1
    return 0
