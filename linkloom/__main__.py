"""CLI entry point for ``python -m linkloom`` and ``spark-submit linkloom/__main__.py``."""

import sys

from linkloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
