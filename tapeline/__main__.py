"""Entry point for ``python -m tapeline`` and ``spark-submit``."""

import sys

from tapeline.cli import main

if __name__ == "__main__":
    sys.exit(main())
