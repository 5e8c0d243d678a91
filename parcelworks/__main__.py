"""CLI entry point for ``python -m parcelworks`` and ``spark-submit``."""

from parcelworks.cli import main

if __name__ == "__main__":
    main()
