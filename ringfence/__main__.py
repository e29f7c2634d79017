"""CLI entry point for ``python -m ringfence`` and ``spark-submit``."""

from ringfence.cli import main

if __name__ == "__main__":
    main()
