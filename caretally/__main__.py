"""Entry point for ``python -m caretally`` and for spark-submit."""

import sys

from caretally.cli import main

if __name__ == "__main__":
    sys.exit(main())
