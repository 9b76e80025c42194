"""Generic DataFrame operators, independent of plants, feeds and warehouse tables."""
