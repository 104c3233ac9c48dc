"""CLI entry point for ``python -m credit_signals`` and ``spark-submit``."""

import sys

from credit_signals.cli import main

sys.exit(main())
