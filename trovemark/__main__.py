"""Entry point for ``python -m trovemark`` and ``spark-submit``."""

import sys

from trovemark.cli import main

if __name__ == "__main__":
    sys.exit(main())
