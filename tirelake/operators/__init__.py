"""DataFrame-to-DataFrame operators over the shop tables and requests."""
