"""Entry point for ``python -m passbook`` and ``spark-submit``."""

from passbook.cli import main

if __name__ == "__main__":
    main()
