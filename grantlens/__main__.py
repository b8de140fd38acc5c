"""CLI entry point for ``python -m grantlens`` and ``spark-submit``."""

from grantlens.jobs.cli import main

if __name__ == "__main__":
    main()
