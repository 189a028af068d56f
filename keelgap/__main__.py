"""Entry point for ``python -m keelgap`` and ``spark-submit``."""

import sys

from keelgap.cli import main

if __name__ == "__main__":
    sys.exit(main())
