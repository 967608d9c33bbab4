"""Reports and exports built on the staged feed and the star schema."""
