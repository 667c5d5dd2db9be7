"""Readers of exported events and of the log-folder listings."""
