"""Storage I/O for input feeds, warehouse tables and scratch space."""
