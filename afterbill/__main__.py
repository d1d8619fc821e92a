"""Entry point for ``python -m afterbill`` and ``spark-submit``."""

from afterbill.cli import main

if __name__ == "__main__":
    main()
