"""Entry point for ``python -m sensorlake`` and ``spark-submit``."""

import sys

from sensorlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
