"""Entry point for ``python -m ringtrace`` and ``spark-submit``."""

import sys

from ringtrace.cli import main

if __name__ == "__main__":
    sys.exit(main())
