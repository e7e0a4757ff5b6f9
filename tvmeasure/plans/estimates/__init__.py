"""Jobs that compute approximate results from compact summaries, with bounded error."""
