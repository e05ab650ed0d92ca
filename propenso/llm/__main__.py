"""CLI entry point for corpus jobs. See `python -m propenso.llm --help`."""

from propenso.llm.cli import main

if __name__ == "__main__":
    main()
