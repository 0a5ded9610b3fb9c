"""DataFrame-to-DataFrame jobs over the event log, dimensions and metric samples."""
