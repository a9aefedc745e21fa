"""Run a job with `python -m shelfrank <job> ...`, or pass this file to `spark-submit`."""

from shelfrank.cli import main

if __name__ == "__main__":
    main()
