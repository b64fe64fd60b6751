"""Reading changelogs under their fixed schemas, validating them, and writing results."""
