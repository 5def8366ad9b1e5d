"""Command-line entry point for the corpus jobs: `python -m vetferry.llm`."""

from vetferry.catalog import jobs
from vetferry.cli import main

if __name__ == "__main__":
    main(offered=jobs(["llm"]))
