"""Entry point for ``python -m tallyguard`` and ``spark-submit``."""

import sys

from tallyguard.cli import main

if __name__ == "__main__":
    sys.exit(main())
