"""Entry point for ``python -m firmpulse`` and ``spark-submit``."""

import sys

from firmpulse.cli import main

sys.exit(main())
