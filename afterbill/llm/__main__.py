"""Entry point for ``python -m afterbill.llm JOB INPUT_DIR OUTPUT_DIR``."""

from afterbill.llm.cli import main

if __name__ == "__main__":
    main()
