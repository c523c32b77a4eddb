"""Entry point for `python -m tableferry` and `spark-submit`."""

from tableferry.cli import main

if __name__ == "__main__":
    main()
