"""Models trained on lake data. Each is saved to a new folder, reloaded for scoring, and evaluated on later data."""
