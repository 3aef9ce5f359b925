"""CLI entry point: run `python -m ebbline`, or pass this file to `spark-submit`."""

from ebbline.cli import main

main()
