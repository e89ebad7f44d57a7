"""Entry point for ``python -m flowtrace`` and for spark-submit."""

import sys

from flowtrace.cli import main

sys.exit(main())
