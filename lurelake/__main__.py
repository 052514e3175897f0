"""Entry point for ``python -m lurelake`` and ``spark-submit``."""

from lurelake.cli import main

if __name__ == "__main__":
    main()
