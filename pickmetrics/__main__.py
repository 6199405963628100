"""CLI entry point for ``python -m pickmetrics`` and ``spark-submit``."""

from pickmetrics.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
