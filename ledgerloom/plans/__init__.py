"""Jobs that read warehouse tables, apply operators and write the results back.

Individual steps take a ``Transaction``, so the caller controls which steps are committed together. Full runs take the
``Warehouse`` and commit stage by stage. Both are idempotent.
"""
