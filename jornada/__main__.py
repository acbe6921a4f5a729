"""Entry point for ``python -m jornada`` and spark-submit."""

from jornada.cli import main

if __name__ == "__main__":
    main()
