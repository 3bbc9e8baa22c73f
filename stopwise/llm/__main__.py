"""CLI entry point for the text jobs: `python -m stopwise.llm JOB DATA_DIR`."""

from stopwise.cli import main
from stopwise.llm import jobs

if __name__ == "__main__":
    main(topics=[jobs])
