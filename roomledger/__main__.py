"""CLI entry point for ``python -m roomledger`` and ``spark-submit``."""

import sys

from roomledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
