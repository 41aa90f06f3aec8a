"""Entry point for ``python -m farmgate`` and ``spark-submit``."""

from farmgate.cli import main

if __name__ == "__main__":
    main()
