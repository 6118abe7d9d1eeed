"""Jobs that ingest, validate and merge downloaded price files."""
