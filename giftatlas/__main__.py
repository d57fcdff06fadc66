"""Entry point for ``python -m giftatlas`` and ``spark-submit``."""

from giftatlas.cli import main

if __name__ == "__main__":
    main()
