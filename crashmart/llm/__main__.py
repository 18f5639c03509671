"""Entry point for ``python -m crashmart.llm``."""

from crashmart.llm.cli import main

raise SystemExit(main())
