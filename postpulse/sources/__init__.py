"""Tables, message topics and the stored-post table."""
