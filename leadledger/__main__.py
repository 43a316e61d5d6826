"""Entry point for ``python -m leadledger`` and ``spark-submit``."""

from leadledger.cli import console

if __name__ == "__main__":
    console()
