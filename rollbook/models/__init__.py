"""Jobs that fit statistical models to institutional research tables."""
