"""Read exports from the legacy billing systems and normalize them to a common schema."""
