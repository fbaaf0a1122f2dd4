"""Entry point for running jobs with ``python -m liftgauge`` or spark-submit."""

import sys

from liftgauge.cli import main

sys.exit(main())
