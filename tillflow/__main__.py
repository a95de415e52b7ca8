"""CLI entry point. Run ``python -m tillflow`` or pass this file to ``spark-submit``."""

from tillflow.cli import main

main()
