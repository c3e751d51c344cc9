"""CLI entry point for the corpus jobs: ``python -m liftwright.llm JOB DATA_DIR [options]``."""

from liftwright.cli import main
from liftwright.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
