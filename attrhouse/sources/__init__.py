"""Data sources and sinks: source definitions, slice directories and stored tables."""
