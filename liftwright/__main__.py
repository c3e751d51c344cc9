"""Entry point for ``python -m liftwright`` and for ``spark-submit``."""

from liftwright.cli import main

if __name__ == "__main__":
    main()
