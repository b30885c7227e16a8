"""Command-line entry point: `python -m starcast --help`."""

from starcast.cli import main

main()
