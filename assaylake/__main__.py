"""CLI entry point for ``python -m assaylake``."""

import sys

from assaylake.cli import main

sys.exit(main())
