"""CLI entry point for `python -m propenso` and `spark-submit`."""

from propenso.cli import main

if __name__ == "__main__":
    main()
