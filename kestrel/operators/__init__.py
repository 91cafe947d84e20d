"""DataFrame operators: windows and rankings, event patterns, set membership,
as-of lookups."""
