"""Entry point for ``python -m txnrisk.llm JOB ...``."""

from txnrisk.cli import main
from txnrisk.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
