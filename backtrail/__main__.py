"""Entry point for ``python -m backtrail`` and for ``spark-submit``."""

import sys

from backtrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
