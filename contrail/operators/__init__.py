"""DataFrame-in, DataFrame-out operators over the typed flight table."""
