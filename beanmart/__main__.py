"""Entry point for ``python -m beanmart`` and ``spark-submit``."""

import sys

from beanmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
