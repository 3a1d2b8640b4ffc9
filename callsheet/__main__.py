"""CLI entry point for `python -m callsheet` and `spark-submit`."""

import sys

from callsheet.cli import main

sys.exit(main())
