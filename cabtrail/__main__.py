"""CLI entry point for ``python -m cabtrail`` and ``spark-submit``."""

from cabtrail.cli import main

if __name__ == "__main__":
    main()
