"""DataFrame operators: extract, cleanse, validate, upsert, reports, change feed and sketches."""
