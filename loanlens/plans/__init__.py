"""Ready-made jobs over the loan tables. Each query function takes a session
and the folder holding the tables and returns a DataFrame; ``write_*``
functions run the matching export."""
