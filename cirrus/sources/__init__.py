"""Reading and landing tables: declared-schema scans, CSV exports, seeds, catalogs and spines."""
