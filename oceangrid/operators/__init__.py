"""DataFrame-to-DataFrame operators on fields and catalogs."""
