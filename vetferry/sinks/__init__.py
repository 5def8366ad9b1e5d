"""Write Parquet tables so that updating one clinic never affects another."""
