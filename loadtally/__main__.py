"""CLI entry point. Run with ``python -m loadtally`` or as the main file of ``spark-submit``."""

import sys

from loadtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
