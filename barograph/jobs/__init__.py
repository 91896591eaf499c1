"""Scheduled jobs. Each writes to warehouse tables and is safe to rerun."""
