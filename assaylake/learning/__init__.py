"""Machine learning models trained on molecular profiles."""
