"""CLI entry point for ``python -m pagequarry`` and ``spark-submit``."""

from pagequarry.cli import main

main()
