"""Entry point for ``python -m ebbtide`` and for ``spark-submit``."""

import sys

from ebbtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
