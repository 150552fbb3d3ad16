"""Writers: replaced, appended, partitioned and JDBC tables."""
