"""Producer plans: the inventory, its lookups and the events published from both."""
