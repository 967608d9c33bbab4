"""Storage I/O for the landing folder, the warehouse tables and scratch space."""
