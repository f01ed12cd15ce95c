"""Writers to files, message topics, key-value hashes, search indexes and SQL tables."""
