"""Entry point for ``python -m termwise`` and ``spark-submit``."""

from termwise.cli import main

if __name__ == "__main__":
    main()
