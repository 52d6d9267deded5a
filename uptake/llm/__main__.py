"""Entry point for running the corpus operators with `python -m uptake.llm` or spark-submit."""

from uptake.llm.commands import main

main()
