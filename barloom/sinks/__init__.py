"""Output directories and the tables that jobs write to them."""
