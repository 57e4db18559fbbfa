"""Ready-to-run jobs over folders of raw tables and landing folders of raw files."""
