"""Entry point for ``python -m bidsieve`` and for ``spark-submit``."""

import sys

from bidsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
