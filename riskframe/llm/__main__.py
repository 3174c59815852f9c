"""CLI for the corpus jobs: ``python -m riskframe.llm JOB --data DIR [--out DIR]``."""

import sys

from riskframe import cli
from riskframe.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(jobs=cli.get_module_jobs(jobs)))
