"""Entry point for ``python -m stationflow`` and for ``spark-submit``."""

from stationflow.cli import main

if __name__ == "__main__":
    main()
