"""Entry point for ``python -m forecourt.llm`` and ``spark-submit``."""

from forecourt.llm.cli import main

if __name__ == "__main__":
    main()
