"""Statistical models. Work that scales with the data is distributed; only fixed-size systems are solved on one node."""
