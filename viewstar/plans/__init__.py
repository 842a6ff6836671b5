"""Whole jobs: the warehouse load, its maintenance and the job catalog."""
