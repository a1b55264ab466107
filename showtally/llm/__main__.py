"""Entry point for ``python -m showtally.llm`` and for spark-submit."""

import sys

from showtally.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
