"""CLI entry point, also used as the spark-submit application script."""

from skyledger.cli import main

if __name__ == "__main__":
    main()
