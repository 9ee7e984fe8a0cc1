"""Run a job with `python -m pubworks`, or pass this file to spark-submit."""

from pubworks.cli import main

if __name__ == "__main__":
    main()
