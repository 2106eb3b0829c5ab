"""Command-line entry point: run `python -m shelfcast JOB --data-dir ...`, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime

from shelfcast.jobs import JOBS
from shelfcast.session import build_session
from shelfcast.storage.layout import LOSSLESS_CSV_OPTIONS

# Each job exposes only the options that match its parameter names.
_OPTIONS = {
    "data_dir": {"required": True, "help": "folder of the input tables"},
    "out_dir": {
        "help": "folder of the saved tables (default: a scratch folder that ends with the run)"
    },
    "run_date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day of the run, as yyyy-mm-dd",
    },
    "stores": {"type": int, "nargs": "+", "help": "run for these stores only"},
    "city": {"help": "this city only"},
    "train_missing": {
        "action": "store_true",
        "help": "train a model for each store without a usable stored one",
    },
    "retrain": {
        "action": "store_true",
        "help": "replace the models that earlier runs trained",
    },
    "report_only": {
        "action": "store_true",
        "help": "report on the last run in the output folder, without a new one",
    },
    "propose_only": {
        "action": "store_true",
        "help": "use the forecasts in the output folder, without a new run",
    },
    "models_in": {
        "help": "score with the models that were trained into this output folder"
    },
    "inbox_only": {
        "action": "store_true",
        "help": "apply new inbox files to the saved calendar, without a rebuild",
    },
    "published_in": {
        "help": "read the forecasts that the daily run published in this output folder"
    },
    "past_runs": {
        "type": datetime.fromisoformat,
        "nargs": "*",
        "help": "times of earlier merges to repeat",
    },
    "files_per_batch": {
        "type": int,
        "help": "at most this many input files per micro-batch",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand and promotion planning on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            subparser.add_argument(
                "--" + parameter.replace("_", "-"),
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter],
            )
        subparser.add_argument(
            "--export",
            metavar="PATH",
            help="write the result to this new folder, as Parquet",
        )
        subparser.add_argument(
            "--csv", action="store_true", help="export as CSV with a header instead"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then export its result or print the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    export_path = options.pop("export")
    as_csv = options.pop("csv")
    result_df = job(build_session(), **options)
    if not export_path:
        result_df.show()
    elif as_csv:
        result_df.write.save(export_path, "csv", **LOSSLESS_CSV_OPTIONS)
    else:
        result_df.write.parquet(export_path)


if __name__ == "__main__":
    main()
