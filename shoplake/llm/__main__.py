"""Entry point of the corpus CLI for ``python -m shoplake.llm`` and ``spark-submit``."""

from shoplake.llm.cli import main

if __name__ == "__main__":
    main()
