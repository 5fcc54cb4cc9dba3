"""Entry point for ``python -m threadmood`` and for spark-submit."""

from threadmood.cli import main

if __name__ == "__main__":
    main()
