"""Entry point for ``python -m milepost`` and ``spark-submit milepost/__main__.py``."""

from milepost.cli import main

if __name__ == "__main__":
    main()
