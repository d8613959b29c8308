"""Entry point for running the corpus jobs with ``python -m loadloom.llm`` or ``spark-submit``."""

from loadloom.llm.jobs import main

if __name__ == "__main__":
    main()
