"""Entry point for ``python -m tallyguard.llm`` and ``spark-submit``."""

import sys

from tallyguard.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
