"""Sources: table, catalog, raw-zone JSON, landed CSV and JDBC readers."""
