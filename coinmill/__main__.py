"""Entry point for ``python -m coinmill`` and ``spark-submit``."""

from coinmill.cli import main

main()
