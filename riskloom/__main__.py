"""CLI entry point. Run ``python -m riskloom`` or pass this file to spark-submit."""

import sys

from riskloom.cli import main

sys.exit(main())
