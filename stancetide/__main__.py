"""CLI entry point. Run `python -m stancetide`, or pass this file to `spark-submit`."""

from stancetide.cli import main

if __name__ == "__main__":
    main()
