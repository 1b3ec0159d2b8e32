"""Entry point for ``python -m fleetcensus`` and ``spark-submit``."""

from fleetcensus.cli import main

if __name__ == "__main__":
    main()
