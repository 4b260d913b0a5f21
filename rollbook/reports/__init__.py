"""Reports built on the warehouse tables."""
