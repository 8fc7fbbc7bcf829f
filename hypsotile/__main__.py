"""Entry point for ``python -m hypsotile`` and for spark-submit."""

from hypsotile.cli import main

if __name__ == "__main__":
    main()
