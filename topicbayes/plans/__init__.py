"""End-to-end jobs assembled from the operators, and session settings."""
