"""Entry point for `python -m stopwise` and for spark-submit."""

from stopwise.cli import main

if __name__ == "__main__":
    main()
