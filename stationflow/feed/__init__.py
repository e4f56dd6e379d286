"""Transform the raw message log into station observations, polling sessions, and rentals and returns."""
