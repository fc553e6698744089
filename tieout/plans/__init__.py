"""Jobs and queries over one landing folder: each function takes a Spark
session and the folder holding the landing tables and returns a DataFrame."""
