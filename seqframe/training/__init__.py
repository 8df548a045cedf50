"""Data-parallel training and scoring of the next-token network and its linear baseline."""
