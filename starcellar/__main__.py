"""Entry point for ``python -m starcellar`` and ``spark-submit``."""

from starcellar.cli import main

if __name__ == "__main__":
    main()
