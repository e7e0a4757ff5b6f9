"""Jobs that process uploaded placement mappings, with their SQL definitions."""
