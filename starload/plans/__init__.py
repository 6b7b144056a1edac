"""Jobs: each takes a Spark session and input/target locations and returns a DataFrame."""
