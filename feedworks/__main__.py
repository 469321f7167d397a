"""Entry point for ``python -m feedworks``."""

import sys

from feedworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
