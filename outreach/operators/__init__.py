"""DataFrame-to-DataFrame operators. None writes; sinks live in outreach.sources."""
