"""Entry point for `python -m vitalstrata` and spark-submit."""

import sys

from vitalstrata.cli import main

sys.exit(main())
