"""Command-line entry point for the corpus jobs: `python -m shelfcast.llm JOB --data-dir ...`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shelfcast.llm import queries
from shelfcast.llm.revisits import resolve_archives
from shelfcast.session import build_session

JOBS = (
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.document_languages,
    queries.toxicity_scores,
    queries.license_scan,
    queries.bpe_round_trip,
    queries.token_counts,
    queries.nearest_neighbours,
    queries.language_model_scores,
    queries.conversation_trie,
    queries.conversation_repairs,
    resolve_archives,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.replace("%", "%%"), description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--data-dir", required=True, help="folder of the input")
        subparser.add_argument(
            "--export",
            metavar="PATH",
            help="write the result to this new folder, as Parquet",
        )
        if "tokenizer_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--tokenizer-dir",
                help="folder of the vocabulary files (default: TOKENIZER_DIR)",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then export its result or print the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    export_path = options.pop("export")
    result_df = job(build_session(), **options)
    if export_path:
        result_df.write.parquet(export_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
