"""``python -m staylens``: the command-line runner."""

import sys

from staylens.cli import main

sys.exit(main())
