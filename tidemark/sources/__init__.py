"""Reading and writing: table catalogs, JDBC scans, CSV staging and the versioned target store."""
