"""Entry point for `python -m uptake` and spark-submit."""

from uptake.cli import main

main()
