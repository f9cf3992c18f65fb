"""CLI entry point for ``python -m docloom`` and ``spark-submit``."""

import sys

from docloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
