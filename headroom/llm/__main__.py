"""Run a corpus job from the command line: ``python -m headroom.llm JOB DATA_DIR [options]``."""

from headroom.__main__ import main
from headroom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
