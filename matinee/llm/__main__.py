"""CLI entry point for the corpus jobs: ``python -m matinee.llm JOB``."""

from matinee.cli import main
from matinee.llm import jobs

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        purpose="Prepare a text corpus for training language models.",
    )
