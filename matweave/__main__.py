"""Entry point for ``python -m matweave`` and ``spark-submit``."""

import sys

from matweave.cli import main

sys.exit(main())
