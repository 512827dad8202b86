"""Boosted trees, nearest-neighbour regression and the experiments run with them."""
