"""Entry point for ``python -m seatcast`` and ``spark-submit``."""

from seatcast.cli import main

if __name__ == "__main__":
    main()
