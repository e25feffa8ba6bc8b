"""Entry point for ``python -m crewmart`` and for ``spark-submit``."""

import sys

from crewmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
