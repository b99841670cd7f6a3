"""Entry point for ``python -m farreach`` and for ``spark-submit``."""

from farreach.cli import main

if __name__ == "__main__":
    main()
