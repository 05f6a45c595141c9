"""Reading inputs under declared schemas: tables, JDBC, landed message files."""
