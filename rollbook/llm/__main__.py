"""Command-line entry point: `python -m rollbook.llm <query> --data-dir <folder>`."""

from rollbook.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
