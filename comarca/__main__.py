"""CLI entry point. Run with `python -m comarca`, or pass this file to spark-submit."""

import sys

from comarca.cli import main

if __name__ == "__main__":
    sys.exit(main())
