"""Run the corpus jobs: ``python -m curbside.llm``."""

from curbside.llm.cli import main

if __name__ == "__main__":
    main()
