"""CLI entry point. Run `python -m trustgauge`, or pass this file to spark-submit."""

import sys

from trustgauge.cli import main

sys.exit(main())
