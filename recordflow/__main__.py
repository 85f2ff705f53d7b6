"""Entry point for `python -m recordflow` and for `spark-submit`."""

import sys

from recordflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
