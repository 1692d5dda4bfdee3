"""Load folders of CSV exports into cataloged, validated and reconciled warehouse tables."""

__version__ = "0.1.0"
