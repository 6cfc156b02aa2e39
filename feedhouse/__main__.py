"""CLI entry point for ``python -m feedhouse`` and spark-submit."""

import sys

from feedhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
