"""CLI entry point for ``python -m evenkeel`` and ``spark-submit``."""

import sys

from evenkeel.cli import main

if __name__ == "__main__":
    sys.exit(main())
