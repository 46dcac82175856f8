"""Entry point for ``python -m barlake`` and ``spark-submit``."""

from barlake.cli import main

if __name__ == "__main__":
    main()
