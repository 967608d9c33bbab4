"""Entry point for ``python -m starcellar.llm`` and ``spark-submit``."""

from starcellar.llm.cli import main

if __name__ == "__main__":
    main()
