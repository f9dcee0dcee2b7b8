"""Loading, cleaning and enriching raw readings."""
