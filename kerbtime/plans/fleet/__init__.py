"""Fleet, traffic and stop analyses based on bus GPS tracks."""
