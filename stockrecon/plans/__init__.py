"""Jobs composed from the operators, over a snapshot of the source tables."""
