"""Entry point for `python -m idloom` and spark-submit."""

import logging
import sys

from idloom.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("idloom").setLevel(logging.INFO)
    sys.exit(main())
