"""CLI entry point. Run ``python -m tallyweir`` or pass this file to ``spark-submit``."""

import sys

from tallyweir.cli import main

sys.exit(main())
