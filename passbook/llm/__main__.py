"""Entry point for ``python -m passbook.llm``."""

from passbook.cli import main
from passbook.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="passbook.llm")
