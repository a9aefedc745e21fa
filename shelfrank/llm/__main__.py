"""Command-line entry point for the corpus jobs: `python -m shelfrank.llm`."""

from shelfrank import cli
from shelfrank.llm import queries

if __name__ == "__main__":
    cli.main(available=cli.discover_jobs([queries]))
