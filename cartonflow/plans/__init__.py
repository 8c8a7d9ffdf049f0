"""Query catalog and whole jobs that publish their outputs."""
