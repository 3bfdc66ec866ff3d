"""DataFrame-to-DataFrame operators over the bar table."""
