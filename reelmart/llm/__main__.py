"""CLI entry point: run ``python -m reelmart.llm <job> ...``, or pass this file to ``spark-submit``."""

from reelmart.llm.cli import main

if __name__ == "__main__":
    main()
