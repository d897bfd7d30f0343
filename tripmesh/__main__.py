"""Entry point for `python -m tripmesh` and `spark-submit`."""

from tripmesh.cli import main

if __name__ == "__main__":
    main()
