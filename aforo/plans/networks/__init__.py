"""Graph analysis of provider and municipality networks."""
