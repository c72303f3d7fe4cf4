"""Models trained on historical data from the marts."""
