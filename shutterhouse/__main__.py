"""CLI entry point. Run `python -m shutterhouse`, or pass this file to `spark-submit`."""

from shutterhouse.cli import main

raise SystemExit(main())
