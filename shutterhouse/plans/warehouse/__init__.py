"""Daily load of operational tables into the dimensions, tag bridge and fact tables."""
