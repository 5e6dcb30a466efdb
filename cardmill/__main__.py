"""Entry point for ``python -m cardmill``."""

from cardmill.cli import main

if __name__ == "__main__":
    main()
