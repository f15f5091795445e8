"""Storage layer: warehouse tables, the quarantine and the surrogate key registry."""
