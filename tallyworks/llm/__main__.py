"""The corpus jobs as commands: `python -m tallyworks.llm JOB --data-dir ... --output-dir ...`."""

from tallyworks.cli import discover_jobs, main
from tallyworks.llm import jobs

main(jobs=discover_jobs(jobs))
