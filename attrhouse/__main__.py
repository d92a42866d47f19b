"""Entry point for ``python -m attrhouse`` and ``spark-submit``."""

from attrhouse.cli import main

if __name__ == "__main__":
    main()
