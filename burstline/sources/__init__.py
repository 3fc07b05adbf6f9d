"""Reading and writing tick and effort tables, Avro records and Avro files."""
