"""Pipeline definitions: the sources each run reads, the tables it builds and their targets."""
