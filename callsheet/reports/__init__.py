"""Sales and revenue operations reports built on the warehouse tables."""
