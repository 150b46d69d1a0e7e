"""Data-parallel training: distributing rows and weights to workers and aggregating their updates."""
