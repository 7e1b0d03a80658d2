"""Entry point for `python -m sensorgrid` and spark-submit."""

from sensorgrid.cli import main

main()
