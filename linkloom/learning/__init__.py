"""Machine learning models trained on the link graph and page reviews."""
