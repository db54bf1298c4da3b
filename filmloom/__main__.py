"""CLI entry point for `python -m filmloom` and `spark-submit`."""

from filmloom.cli import main

if __name__ == "__main__":
    main()
