"""Entry point for `python -m venuelens` and for `spark-submit`."""

import sys

from venuelens.cli import main

sys.exit(main())
