"""Reports and jobs over listings, captures and exports."""
