"""CLI entry point for the corpus jobs: ``python -m modelyard.llm JOB --data-dir FOLDER``."""

from modelyard.cli import main
from modelyard.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
