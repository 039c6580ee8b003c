"""Command-line entry point for the corpus jobs."""

import sys

from saleclock.cli import build_parser, main
from saleclock.llm import jobs

JOBS = {name: getattr(jobs, name) for name in jobs.__all__}

if __name__ == "__main__":
    sys.exit(main(parser=build_parser(JOBS, jobs.__doc__)))
