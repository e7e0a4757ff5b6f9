"""Tables that Structured Streaming keeps up to date as feed files arrive."""
