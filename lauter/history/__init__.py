"""Change tracking across snapshots: change feeds, version history and trends."""
