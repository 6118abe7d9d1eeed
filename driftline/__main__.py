"""CLI entry point. Run `python -m driftline` or pass this file to `spark-submit`."""

import sys

from driftline.cli import main

if __name__ == "__main__":
    sys.exit(main())
