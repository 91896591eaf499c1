"""Entry point for ``python -m barograph`` and ``spark-submit``."""

import sys

from barograph.cli import main

if __name__ == "__main__":
    sys.exit(main())
