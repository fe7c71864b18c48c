"""Consumer complaint reports covering records, companies and narratives."""
