"""CLI entry point for `python -m rillworks` and `spark-submit`."""

from rillworks.cli import main

if __name__ == "__main__":
    main()
