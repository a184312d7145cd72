"""Command-line interface for running any query or job by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tickerloom.plans import (
    backtests,
    dashboards,
    forecasts,
    indicators,
    ingest,
    learning,
    nightly,
    quality,
    reports,
    research,
    warehouse,
)
from tickerloom.session import build_session
from tickerloom.streaming import refresh

MODULES = (
    nightly,
    ingest,
    warehouse,
    refresh,
    quality,
    reports,
    dashboards,
    indicators,
    forecasts,
    learning,
    research,
    backtests,
)

# Job parameters exposed as CLI options on the jobs that accept them.
JOB_OPTIONS = {
    "out_dir": {"required": True, "help": "the folder for what the job writes"},
    "model_dir": {
        "help": "use the classifiers saved in this folder instead of training them"
    },
    "ticker": {"help": "look up this ticker only"},
    "files_per_batch": {
        "type": int,
        "help": "merge at most this many landed files at a time",
    },
    "generated_at": {
        "type": datetime.fromisoformat,
        "help": "the ISO time to stamp documents with; default: now",
    },
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: job
        for module in MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


class _FailedStepCounter(logging.Handler):
    """Logging handler that counts steps that failed without aborting the job."""

    def __init__(self):
        super().__init__(logging.ERROR)
        self.count = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.count += 1


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Equity research on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "data_dir", help="the folder with the feeds and the stored tables"
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in JOB_OPTIONS:
                kwargs = {
                    "required": parameter.default is parameter.empty
                } | JOB_OPTIONS[option]
                subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the returned rows to a new Parquet folder",
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="else print N of them"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code: 1 if any step failed, otherwise 0."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    failure_counter = _FailedStepCounter()
    logging.getLogger("tickerloom").addHandler(failure_counter)

    job_kwargs = {
        name: value for name, value in vars(args).items() if name in JOB_OPTIONS
    }
    result_df = discover_jobs()[args.job](build_session(), args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)
    return 1 if failure_counter.count else 0
