"""CLI entry point for the corpus jobs: ``python -m shelfscope.llm``."""

import sys

from shelfscope.cli import main
from shelfscope.llm.jobs import JOBS

sys.exit(main(jobs=JOBS))
