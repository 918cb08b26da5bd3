"""Column-level building blocks: text rules, time parts, emoji naming, score rules."""
