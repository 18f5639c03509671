"""Entry point for ``python -m crashmart``."""

from crashmart.cli import main

raise SystemExit(main())
