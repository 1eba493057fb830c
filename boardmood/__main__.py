"""CLI entry point for ``python -m boardmood`` and ``spark-submit``."""

from boardmood.cli import main

main()
