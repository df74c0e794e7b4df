"""CLI entry point for `python -m ticklake` and `spark-submit`."""

import sys

from ticklake.cli import main

if __name__ == "__main__":
    sys.exit(main())
