"""CLI entry point: ``python -m docloom.llm JOB --source FOLDER [--output FOLDER] [options]``."""

import sys

from docloom.cli import get_module_jobs, main
from docloom.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
