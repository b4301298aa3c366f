"""Entry point for ``python -m quayload``."""

from quayload.cli import main

raise SystemExit(main())
