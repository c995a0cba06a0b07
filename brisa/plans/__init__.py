"""The named queries and jobs, each a function of a session and the folder holding the input tables."""
