"""Command-line entry point for corpus jobs: ``python -m cardmill.llm --help``."""

from cardmill.cli import main
from cardmill.jobs import get_module_jobs
from cardmill.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
