"""CLI entry point for ``python -m platelens``."""

from platelens.cli import main

main()
