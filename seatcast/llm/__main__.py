"""Run a corpus job from the command line."""

from seatcast import cli
from seatcast.llm import jobs

if __name__ == "__main__":
    cli.main(available=cli.discover_jobs(jobs))
