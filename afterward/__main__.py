"""CLI entry point for ``python -m afterward`` and ``spark-submit``."""

from afterward.cli import main

if __name__ == "__main__":
    main()
