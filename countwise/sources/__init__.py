"""Sources: declared-schema table readers, stream readers and replaying feeds."""
