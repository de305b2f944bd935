"""Sales warehouse on Spark: raw load, cleansing, star schema, reports and checks."""
