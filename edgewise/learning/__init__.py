"""Machine learning models trained on a graph's structure and properties."""
