"""CLI entry point for the corpus jobs: ``python -m pagequarry.llm JOB LOCATION... [options]``."""

from pagequarry.cli import build_parser, main
from pagequarry.llm.jobs import JOBS

if __name__ == "__main__":
    main(
        parser=build_parser(
            JOBS, "pagequarry.llm", "Preparing a training corpus on Spark."
        )
    )
