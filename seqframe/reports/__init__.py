"""Read-only analyses of a corpus, its examples and training run logs."""
