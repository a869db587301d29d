"""Entry point for ``python -m shoptrail`` and ``spark-submit``."""

from shoptrail.cli import main

main()
