"""Entry point for ``python -m dimlake`` and ``spark-submit``."""

from dimlake.cli import main

if __name__ == "__main__":
    main()
