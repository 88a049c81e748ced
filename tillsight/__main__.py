"""Entry point for `python -m tillsight`."""

from tillsight.cli import main

main()
