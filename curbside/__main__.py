"""CLI entry point: run ``python -m curbside`` or pass this file to ``spark-submit``."""

from curbside.cli import main

if __name__ == "__main__":
    main()
