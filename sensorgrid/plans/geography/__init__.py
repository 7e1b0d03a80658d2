"""Jobs that build static geospatial data: the grid, terrain and proximity lookups."""
