"""Historical queries over the change logs, and tables maintained incrementally from them."""
