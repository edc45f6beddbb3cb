"""Entry point for ``python -m stakeline`` and for ``spark-submit``."""

from stakeline.cli import main

if __name__ == "__main__":
    main()
