"""Entry point for `python -m ticketloom` and `spark-submit ticketloom/__main__.py`."""

from ticketloom.cli import main

raise SystemExit(main())
