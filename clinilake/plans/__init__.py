"""Jobs over an input folder; each report function takes (spark, tables_dir)."""
