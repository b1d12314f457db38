"""Reports that aggregate trips by period, label, route, rider and time of day."""
