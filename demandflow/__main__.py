"""Entry point for ``python -m demandflow`` and ``spark-submit``."""

from demandflow.cli import main

if __name__ == "__main__":
    main()
