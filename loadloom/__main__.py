"""CLI entry point for ``python -m loadloom`` and ``spark-submit``."""

from loadloom.cli import main

if __name__ == "__main__":
    main()
