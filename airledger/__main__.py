"""CLI entry point. Run `python -m airledger`, or pass this file to `spark-submit`."""

import sys

from airledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
