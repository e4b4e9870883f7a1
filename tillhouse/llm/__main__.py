"""Command-line interface: `python -m tillhouse.llm <job> --source <folder> --result <folder>`."""

from tillhouse.cli import main
from tillhouse.llm.queries import CORPUS_JOBS

if __name__ == "__main__":
    main(jobs=CORPUS_JOBS)
