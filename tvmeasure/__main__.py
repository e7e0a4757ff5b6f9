"""The entry point for ``python -m tvmeasure`` and ``spark-submit``."""

from tvmeasure.cli import main

if __name__ == "__main__":
    main()
