"""CLI entry point for `python -m shelfcover` and `spark-submit`."""

from shelfcover.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
