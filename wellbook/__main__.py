"""CLI entry point for ``python -m wellbook``."""

import sys

from wellbook.cli import main

sys.exit(main())
