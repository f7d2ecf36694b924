"""Where records come from: store catalogs, table handles, scans and consumers."""
