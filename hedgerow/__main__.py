"""Entry point for ``python -m hedgerow`` and for spark-submit."""

from hedgerow.cli import main

if __name__ == "__main__":
    main()
