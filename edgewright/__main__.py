"""Entry point for `python -m edgewright` and `spark-submit`."""

from edgewright.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
