"""Entry point for `python -m stayledger` and `spark-submit stayledger/__main__.py`."""

from stayledger.cli import main

if __name__ == "__main__":
    main()
