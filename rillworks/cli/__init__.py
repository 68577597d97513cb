"""The `rillworks` command-line interface."""

from rillworks.cli.commands import main

__all__ = ["main"]
