"""Jobs: each reads a catalog folder, runs operators, and returns (or writes)
the result. Every job takes (spark, path) so it can be scheduled as is."""
