"""CLI entry point for `python -m swipelake` and spark-submit."""

from swipelake.cli import main

if __name__ == "__main__":
    main()
