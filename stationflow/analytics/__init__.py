"""Reports and forecasts, implemented as DataFrame transformations."""
