"""Entry point for ``python -m faremill`` and ``spark-submit``."""

import sys

from faremill.cli import main

if __name__ == "__main__":
    sys.exit(main())
