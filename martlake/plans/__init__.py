"""Report and analysis plans over the star schema and the run log."""
