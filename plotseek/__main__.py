"""Entry point for ``python -m plotseek`` and ``spark-submit plotseek/__main__.py``."""

import sys

from plotseek.cli import main

if __name__ == "__main__":
    sys.exit(main())
