"""CLI entry point for ``python -m mintcurve`` and ``spark-submit``."""

import sys

from mintcurve.cli import main

if __name__ == "__main__":
    sys.exit(main())
