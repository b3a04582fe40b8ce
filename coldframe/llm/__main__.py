"""The entry point for ``python -m coldframe.llm`` and ``spark-submit``."""

from coldframe.llm.cli import main

if __name__ == "__main__":
    main()
