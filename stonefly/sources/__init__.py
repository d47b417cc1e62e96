"""Sources, sinks and table jobs: file scans, exports, JDBC, loads and rewrites."""
