"""Named reports. Each ``name(spark, data_dir)`` reads the feed's tables from
``data_dir`` and returns a lazy DataFrame; the DataFrame-level function beside
it does the work and can be pointed at any source with the same columns."""
