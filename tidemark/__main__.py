"""Entry point for `python -m tidemark` and `spark-submit`."""

import sys

from tidemark.cli import main

sys.exit(main())
