"""Coin catalog jobs: change history, platform contracts and name collisions."""
