"""Models trained on historical bar data."""
