"""Entry point for ``python -m querytrail``."""

from querytrail.cli import main

main()
