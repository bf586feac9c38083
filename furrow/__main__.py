"""CLI entry point. Also serves as the application file for `spark-submit`."""

from furrow.cli import main

if __name__ == "__main__":
    main()
