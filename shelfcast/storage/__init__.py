"""Output storage: versioned tables, CSV exports and the cluster's shared scratch directory."""
