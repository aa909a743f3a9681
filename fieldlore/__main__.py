"""Entry point for ``python -m fieldlore`` and ``spark-submit``."""

from fieldlore.cli import main

if __name__ == "__main__":
    main()
