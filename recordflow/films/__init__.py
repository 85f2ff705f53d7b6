"""Film-level consolidation, entity resolution and rankings for records with no primary key."""
