"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from credit_signals.cli.parser import main

__all__ = ["main"]
