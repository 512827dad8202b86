"""The journey feature catalogue and the feature matrices built from it."""
