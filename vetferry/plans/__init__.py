"""Transform exports into the target model: mappings, the source registry and end-to-end runs."""
