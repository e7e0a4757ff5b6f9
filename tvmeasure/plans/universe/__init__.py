"""Jobs that build and track the universe, with their SQL definitions."""
