"""Read-only reports over the star schema and its marts."""
