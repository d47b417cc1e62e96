"""DataFrame-to-DataFrame operators; each takes column names as arguments."""
