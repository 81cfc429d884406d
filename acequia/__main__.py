"""CLI entry point for `python -m acequia` and `spark-submit`."""

import sys

from acequia.cli import main

if __name__ == "__main__":
    sys.exit(main())
