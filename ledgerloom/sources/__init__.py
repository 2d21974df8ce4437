"""Data sources and sinks: warehouse tables, report files, external services and document exports."""
