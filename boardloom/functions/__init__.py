"""Column-level building blocks: text cleaning, regex dialect, rounding."""
