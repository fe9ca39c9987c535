"""Entry point for `python -m webvane` and `spark-submit`."""

import sys

from webvane.cli import main

if __name__ == "__main__":
    sys.exit(main())
