"""CLI entry point for ``python -m lauter`` and ``spark-submit``."""

import sys

from lauter.cli import main

sys.exit(main())
