"""Entry point for ``python -m stratafit`` and ``spark-submit stratafit/__main__.py``."""

from stratafit.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
