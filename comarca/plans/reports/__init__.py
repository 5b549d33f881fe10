"""Reports over the star schema. Each takes tables keyed by name, either newly built or read from the warehouse."""
