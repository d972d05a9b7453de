"""Entry point for running the corpus operators with ``python -m tallyhouse.llm`` or ``spark-submit``."""

from tallyhouse.llm.cli import main

main()
