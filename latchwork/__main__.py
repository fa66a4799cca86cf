"""Entry point for ``python -m latchwork`` and ``spark-submit``."""

import sys

from latchwork.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
