"""Run a corpus job: ``python -m fieldlore.llm <job> --input <folder> --result <folder>``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from fieldlore.llm import jobs
from fieldlore.scratch import scratch_scope
from fieldlore.session import build_session

JOBS = (
    jobs.token_counts,
    jobs.token_shards,
    jobs.warc_archives,
    jobs.simhash_groups,
    jobs.page_texts,
    jobs.toxicity_scores,
    jobs.deduplicated_passages,
    jobs.benchmark_leaks,
    jobs.quality_verdicts,
    jobs.training_batches,
)
_OPTIONS = {
    "files_dir": {
        "required": True,
        "help": "new folder for the files and their manifest",
    },
    "tokenizer_dir": {
        "help": "folder of the tokenizer files; by default TOKENIZER_DIR"
    },
    "captured_at": {"type": datetime.fromisoformat, "help": "ISO time of the crawl"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result as Parquet, and clean up its scratch tables."""
    parser = argparse.ArgumentParser(
        "fieldlore.llm", description="Prepare a corpus for training."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--input", required=True, help="folder of the corpus tables"
        )
        command.add_argument(
            "--result", required=True, help="new Parquet folder for the rows"
        )
        for name, option in list(inspect.signature(job).parameters.items())[2:]:
            flag = f"--{name.replace('_', '-')}"
            command.add_argument(flag, default=option.default, **_OPTIONS[name])
    options = vars(parser.parse_args(argv))
    job, input_dir, result_dir = map(options.pop, ("job", "input", "result"))
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        job(spark, input_dir, **options).write.parquet(result_dir)


if __name__ == "__main__":
    main()
