"""Run a corpus job from the command line: ``python -m skyledger.llm JOB --data-dir DIR [options]``."""

from skyledger.catalog import get_module_jobs
from skyledger.cli import main
from skyledger.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
