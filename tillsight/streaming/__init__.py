"""Tables maintained by Structured Streaming that handle late-arriving and duplicate records."""
