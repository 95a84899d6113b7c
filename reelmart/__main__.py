"""CLI entry point. Run ``python -m reelmart <job> ...`` or pass this file to ``spark-submit``."""

from reelmart.cli import main

if __name__ == "__main__":
    main()
