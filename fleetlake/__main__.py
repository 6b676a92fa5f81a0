"""CLI entry point for ``python -m fleetlake``."""

from fleetlake.cli import main

if __name__ == "__main__":
    main()
