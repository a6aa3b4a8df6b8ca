"""Entry point for ``python -m peerlake`` and spark-submit."""

import sys

from peerlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
