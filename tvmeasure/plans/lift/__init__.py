"""Jobs that measure conversion lift, with their SQL definitions."""
