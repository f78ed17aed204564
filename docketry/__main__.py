"""CLI entry point. Run as `python -m docketry`, or pass this file to `spark-submit`."""

from docketry.cli import main

main()
