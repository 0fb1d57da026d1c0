"""Entry point for `python -m stayledger.llm`."""

from stayledger.llm.cli import main

if __name__ == "__main__":
    main()
