"""Business reports computed directly from the imported listings."""
