"""Entry point for ``python -m tablecraft``."""

from tablecraft.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
