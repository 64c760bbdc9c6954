"""Models trained on ticks and feed metrics."""
