"""Entry point for ``python -m latchwork.llm`` and ``spark-submit``."""

from latchwork.llm.cli import main

if __name__ == "__main__":
    main()
