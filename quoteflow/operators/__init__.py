"""DataFrame-to-DataFrame operators of extraction, loading and alerting."""
