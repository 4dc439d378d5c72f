"""Entry point for ``python -m tickfold`` and ``spark-submit``."""

from tickfold.cli import main

main()
