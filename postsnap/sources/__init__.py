"""Sources: the post archive, handle requests, a search client, response pages."""
