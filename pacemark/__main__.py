"""CLI entry point. Run with ``python -m pacemark`` or pass this file to ``spark-submit``."""

from pacemark.cli import main

if __name__ == "__main__":
    main()
